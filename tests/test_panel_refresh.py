"""A refreshed niche panel equals one computed from all reviews at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nichescope.plans import marts, staging
from nichescope.sources.store import Store
from nichescope.streaming.panel_refresh import NichePanel

SLIM = "parent_asin string, asin string, timestamp_ms bigint, date string, rating double, verified_purchase boolean, user_id string"


def reviews(rng, n):
    """Reviews made up for the test, few enough of a kind to repeat."""
    rows = []
    for _ in range(n):
        day = rng.randrange(1, 28)
        rows.append((rng.choice([*"ABCDEFGH", None]), rng.choice(["x", None]), rng.choice([day, None]),
                     f"20{rng.randrange(19, 22)}-0{rng.randrange(1, 4)}-{day:02d}", float(rng.randrange(0, 6)), rng.random() < 0.5,
                     rng.choice(["u", "v", None])))
    return rows


@pytest.fixture(scope="module")
def niches(spark):
    return spark.createDataFrame([(p, "n1" if p < "G" else "n2") for p in "ABCDEFG"], "parent_asin string, niche string").cache()


def from_scratch(spark, rows, niches):
    daily = marts.product_day(staging.stage_reviews_slim(spark.createDataFrame(rows, SLIM)))
    first = marts.product_activity(daily).join(niches, "parent_asin")
    panel = marts.panel_rows(marts.product_months(daily).join(niches, "parent_asin"), marts.new_products(first))
    return sorted(map(tuple, panel.collect()))


def test_refreshes_equal_a_panel_from_scratch(spark, niches, tmp_path, monkeypatch):
    rng = random.Random(4)
    panel, rows = NichePanel(spark, str(tmp_path), niches), []
    with pytest.raises(FileNotFoundError):
        panel.table()
    for batch, n in enumerate((60, 25, 8)):
        new = reviews(rng, n) + rng.sample(rows, min(len(rows), 10))
        rows += new
        stats = panel.refresh(spark.createDataFrame(new, SLIM), batch)
        assert sorted(map(tuple, panel.table().collect())) == from_scratch(spark, rows, niches)
        assert stats["rows_in"] == len(new) and panel.commit().batch == batch

    # The same reviews again change nothing.
    before = panel.table().collect()
    assert panel.refresh(spark.createDataFrame(rows, SLIM), 3)["rows_new"] == 0
    assert sorted(panel.table().collect()) == sorted(before)

    # A run that stops before its commit leaves the panel; the next one repeats it.
    new = reviews(rng, 20)
    with monkeypatch.context() as patch:
        patch.setattr(Store, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            panel.refresh(spark.createDataFrame(new, SLIM), 4)
    assert sorted(panel.table().collect()) == sorted(before) and panel.commit().batch == 3
    panel.refresh(spark.createDataFrame(new, SLIM), 4)
    assert sorted(map(tuple, panel.table().collect())) == from_scratch(spark, rows + new, niches)


def test_only_the_largest_products_are_ranked(spark, niches):
    months = spark.createDataFrame([("A", None, 1, 5.0, 0, 0)], "parent_asin string, review_month date, n bigint, rating_sum double, n_low bigint, n_verified bigint")
    first = niches.withColumn("first_review_date", F.lit("2020-01-01").cast("date"))
    plan = marts.panel_rows(months.join(niches, "parent_asin"), marts.new_products(first))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and ", Partial" in plan
