"""Batch ingest: raw products and raw reviews into flat Parquet tables.

* ``ingest_products``: one flat row per raw product record, with cleansed
  price, bounded title and the category path as one string.
* ``slim_reviews`` / ``full_reviews``: period-filtered review rows; slim rows
  for all products, full-text rows only for target-universe products.
* ``run_review_ingest``: writes both outputs from one pass over the reviews.
* ``sample_reviews``: the smoke-run input, the first rows in stored order.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.functions.columns import (
    bounded_text,
    category_path,
    clean_price,
    epoch_to_date,
    in_period_raw,
)
from nichescope.settings import DEFAULT, Settings

SLIM_COLUMNS = ["parent_asin", "asin", "timestamp_ms", "date", "rating", "verified_purchase", "user_id"]
FULL_COLUMNS = SLIM_COLUMNS + ["review_title", "text", "helpful_vote"]
PRODUCT_COLUMNS = ["parent_asin", "title", "main_category", "categories", "price",
                   "average_rating", "rating_number", "store"]


def ingest_products(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flat product table: one row per raw record, repeats kept."""
    return raw.select(
        F.col("parent_asin").cast("string"),
        bounded_text("title", settings.title_max_chars).alias("title"),
        F.col("main_category").cast("string"),
        category_path("categories").alias("categories"),
        clean_price("price").alias("price"),
        F.col("average_rating").cast("double"),
        F.col("rating_number").cast("bigint"),
        F.col("store").cast("string"),
    )


def period_rows(raw: DataFrame, settings: Settings, ts_col: str = "timestamp") -> DataFrame:
    """Reviews whose normalised date lies in the period; the test is also
    written on the raw value so the scan can skip row groups."""
    return (
        raw.where(in_period_raw(F.col(ts_col), settings.period_start, settings.period_end,
                                settings.micros_above))
        .withColumn("_day", epoch_to_date(F.col(ts_col), settings.micros_above))
        .where(F.col("_day").between(F.lit(settings.period_start).cast("date"),
                                     F.lit(settings.period_end).cast("date")))
    )


def slim_projection(ts_col: str = "timestamp") -> list:
    return [
        F.col("parent_asin").cast("string"),
        F.col("asin").cast("string"),
        F.col(ts_col).cast("bigint").alias("timestamp_ms"),
        F.date_format(F.col("_day"), "yyyy-MM-dd").alias("date"),
        F.col("rating").cast("double"),
        F.coalesce(F.col("verified_purchase").cast("boolean"), F.lit(False)).alias("verified_purchase"),
        F.col("user_id").cast("string"),
    ]


def full_projection(settings: Settings, ts_col: str = "timestamp") -> list:
    return slim_projection(ts_col) + [
        bounded_text("title", settings.review_title_max_chars).alias("review_title"),
        bounded_text("text", settings.text_max_chars).alias("text"),
        F.col("helpful_vote").cast("bigint"),
    ]


def slim_reviews(raw: DataFrame, settings: Settings = DEFAULT, ts_col: str = "timestamp") -> DataFrame:
    """Slim review rows of all products within the period, one per kept input
    row (invalid ratings, NULL keys and repeats stay)."""
    return period_rows(raw, settings, ts_col).select(*slim_projection(ts_col))


def full_reviews(raw: DataFrame, universe: DataFrame, settings: Settings = DEFAULT,
                 ts_col: str = "timestamp") -> DataFrame:
    """Full-text rows of target-universe products within the period.  The
    products are hashed, so that no task sorts the texts."""
    rows = period_rows(raw, settings, ts_col)
    return rows.join(universe.select("parent_asin").hint("shuffle_hash"), "parent_asin", "left_semi").select(
        *full_projection(settings, ts_col))


def run_product_ingest(products: DataFrame, out_path: str, settings: Settings = DEFAULT) -> dict:
    """Write the flat product table.  Returns the rows read and the share of
    them with a parsed price, both counted on the input, and the rows found in
    the written table."""
    ingest_products(products, settings).write.parquet(out_path)
    read = products.agg(F.count(F.lit(1)).alias("rows"), F.count(clean_price("price")).alias("priced")).first()
    return {"rows_in": read["rows"], "rows_out": products.sparkSession.read.parquet(out_path).count(),
            "price_parse_rate": round(read["priced"] / read["rows"], 4) if read["rows"] else 0.0}


def run_review_ingest(raw: DataFrame, universe: DataFrame, slim_path: str, full_path: str,
                      settings: Settings = DEFAULT, ts_col: str = "timestamp") -> dict:
    """One pass over raw reviews writing both outputs.

    The period-filtered rows are read once and kept (memory, spilling to
    disk), with texts of target products only, while the slim table and then
    the full-text table are written; a lost block is recomputed from the scan.
    Returns the rows scanned, in the period and of target products, counted on
    the way in, and the rows found in the two written tables.
    """
    targets = universe.select("parent_asin").dropDuplicates().withColumn("_target", F.lit(True))
    rows = (
        period_rows(raw, settings, ts_col).join(targets, "parent_asin", "left")
        .select(*full_projection(settings, ts_col), "_target")
        .withColumns({c: F.when(F.col("_target"), F.col(c)) for c in ("review_title", "text")})
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        rows.select(*SLIM_COLUMNS).write.parquet(slim_path)
        rows.where("_target").select(*FULL_COLUMNS).write.parquet(full_path)
        kept = rows.agg(F.count(F.lit(1)).alias("period"), F.count("_target").alias("targets")).first()
        spark = raw.sparkSession
        return {"rows_scanned": raw.count(), "rows_in_period": kept["period"], "rows_full_niche": kept["targets"],
                "slim_rows": spark.read.parquet(slim_path).count(), "full_rows": spark.read.parquet(full_path).count()}
    finally:
        rows.unpersist()


def first_rows(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first ``n`` rows of a Parquet table in stored order (files by name),
    with ``row_index``, their 1-based position.  Only the first files, as many
    as hold these rows, are looked at."""
    taken, total = [], 0
    for file in sorted(spark.read.parquet(path).inputFiles()):
        if total >= n:
            break
        rows = spark.read.parquet(file)
        taken.append(rows.select("*", (F.col("_metadata.row_index") + total + 1).alias("row_index")))
        total += rows.count()
    return reduce(DataFrame.unionByName, taken).where(F.col("row_index") <= n)


def sample_reviews(first: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Slim rows of the first reviews, with their ``row_index``."""
    return period_rows(first, settings).select("row_index", *slim_projection())
