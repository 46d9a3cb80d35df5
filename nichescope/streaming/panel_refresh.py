"""Upkeep of the niche-by-month panel as reviews arrive.

A refresh takes newly ingested reviews, leaves out those counted before, and
computes only the niche-months anew that they touch: the months of the new
reviews, and for a product whose first review moves to an earlier day, the month
in which it counted as new so far.  All other rows of the panel are carried over.

The reviews, the monthly totals of each product and its first day are logs: every
refresh adds a part.  One commit record names the parts that count, the panel
that goes with them and the last feed batch in it, and replaces the record
before.  A refresh that fails before its record is written leaves no trace in the
results, and the next one takes the same reviews again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.plans import marts, staging
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.files import read_text, write_text
from nichescope.sources.store import Store
from nichescope.streaming.feed_ingest import FeedIngest

REVIEW = ["parent_asin", "asin", "source_timestamp_ms", "source_user_id", "review_date", "rating", "verified_purchase", "review_month"]
#: Columns of the logs; each lies in folders by part and month.
REVIEWS = ("parent_asin string, asin string, source_timestamp_ms bigint, source_user_id string, review_date date, "
           "rating double, verified_purchase boolean, part bigint, review_month date")
MONTHS = ("parent_asin string, n bigint, rating_sum double, n_low bigint, n_verified bigint, first_day date, "
          "part bigint, review_month date")
FIRST_DAYS = "parent_asin string, first_review_date date, part bigint"
NICHE_MONTH = ["niche", "review_month"]


@dataclass(frozen=True)
class Commit:
    """What the results consist of: parts of the logs, the panel, and the last
    feed batch they hold (-1: none)."""

    parts: list[int] = field(default_factory=list)
    panel: str | None = None
    batch: int = -1
    stats: dict = field(default_factory=dict)


class NichePanel:
    """A panel kept up to date below one folder.

    ``niches`` names the niche of each product (parent_asin, niche), those of
    the catch-all niche left out.  It must stay the same from one refresh to
    the next; after a change of the catalogue, start a new panel.
    """

    def __init__(self, spark: SparkSession, root: str, niches: DataFrame, settings: Settings = DEFAULT):
        self.spark, self.store, self.niches, self.settings = spark, Store(spark, root), niches, settings

    def commit(self) -> Commit:
        path = self.store.latest("commits")
        return Commit(**json.loads(read_text(self.spark, f"{path}/commit.json"))) if path else Commit()

    def table(self) -> DataFrame:
        """The panel as of the last refresh."""
        panel = self.commit().panel
        if panel is None:
            raise FileNotFoundError(f"no panel below {self.store.root}")
        return self.spark.read.parquet(panel)

    def _log(self, name: str, schema: str, parts: list[int]) -> DataFrame:
        """The rows of the given parts; others may be left by a failed refresh."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.store.root}/{name}").where(F.col("part").isin(parts))

    def _append(self, name: str, schema: str, rows: DataFrame, part: int) -> DataFrame:
        path = f"{self.store.root}/{name}/part={part}"
        if "review_month" in rows.columns:
            # Files by month, with the crowded months split.
            rows.hint("rebalance", "review_month").write.partitionBy("review_month").parquet(path)
        else:
            rows.write.parquet(path)
        return self._log(name, schema, [part])

    def refresh(self, slim: DataFrame, batch: int = -1) -> dict:
        """Count ingested reviews (the slim ingest columns) that the panel
        doesn't hold yet; returns the statistics of the run."""
        old, part = self.commit(), time.time_ns()
        staged = staging.stage_reviews_slim(slim).select(*REVIEW)
        # At most the months of the analysis period.
        months = [r[0] for r in staged.select("review_month").distinct().collect()]
        seen = self._log("reviews", REVIEWS, old.parts).where(F.col("review_month").isin(months))
        near = staged.select(F.col("parent_asin").alias("product"), F.col("source_timestamp_ms").alias("time")).distinct()
        candidates = seen.join(near, (F.col("parent_asin") == F.col("product"))
                               & F.col("source_timestamp_ms").eqNullSafe(F.col("time")), "left_semi")
        new = self._append("reviews", REVIEWS, staged.subtract(candidates.select(*REVIEW)), part)

        totals = self._append("product_months", MONTHS, marts.product_months(marts.product_day(new, self.settings)), part)
        known = self._log("first_days", FIRST_DAYS, old.parts).groupBy("parent_asin").agg(F.min("first_review_date").alias("before"))
        first = (totals.groupBy("parent_asin").agg(F.min("first_day").alias("first_review_date")).join(known, "parent_asin", "left")
                 .where(F.col("before").isNull() | (F.col("first_review_date") < F.col("before"))))
        moved = first.where(F.col("before").isNotNull()).select("parent_asin", F.trunc("before", "month").alias("review_month"))
        touched = self.store.write("touched", totals.select("parent_asin", "review_month").union(moved)
                                   .join(self.niches, "parent_asin").select(*NICHE_MONTH).distinct())
        self._append("first_days", FIRST_DAYS, first.select("parent_asin", "first_review_date"), part)

        parts = [*old.parts, part]
        rows = self._touched_rows(parts, touched)
        if old.panel:
            rows = self.spark.read.parquet(old.panel).join(touched, NICHE_MONTH, "left_anti").unionByName(rows)
        panel = self.store.new_version("panel")
        rows.write.parquet(panel)
        stats = {"rows_in": slim.count(), "rows_new": new.count(), "niche_months_refreshed": touched.count(),
                 "finished_at": dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")}
        record = self.store.new_version("commits")
        write_text(self.spark, f"{record}/commit.json", json.dumps({"parts": parts, "panel": panel, "batch": batch, "stats": stats}))
        self.store.complete(record)
        return stats

    def _touched_rows(self, parts: list[int], touched: DataFrame) -> DataFrame:
        """The rows of the touched niche-months, from all reviews so far."""
        months = [r[0] for r in touched.select("review_month").distinct().collect()]
        sums = [F.sum(c).alias(c) for c in ("n", "rating_sum", "n_low", "n_verified")]
        products = (self._log("product_months", MONTHS, parts).where(F.col("review_month").isin(months))
                    .join(self.niches, "parent_asin").join(touched, NICHE_MONTH, "left_semi")
                    .groupBy(*NICHE_MONTH, "parent_asin").agg(*sums))
        first = self._log("first_days", FIRST_DAYS, parts).groupBy("parent_asin").agg(F.min("first_review_date").alias("first_review_date"))
        return marts.panel_rows(products, marts.new_products(first.join(self.niches, "parent_asin"))
                                .join(touched, NICHE_MONTH, "left_semi"))


def refresh_from_feed(panel: NichePanel, feed: FeedIngest) -> DataFrame:
    """Ingest the feed files that have landed since the last run, bring them
    into the panel and return it.  Without new files nothing is written."""
    feed.run()
    last, done = feed.last_committed_batch(), panel.commit().batch
    if last is not None and last > done:
        panel.refresh(feed.slim_table(after=done), last)
    return panel.table()
