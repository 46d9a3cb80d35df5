"""Batch ingest: recorded statistics, the sample run, and staging on the
outputs of several runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nichescope.plans import ingest, staging, warehouse
from nichescope.settings import DEFAULT
from nichescope.sources.feed import PRODUCT_FIELDS, read_json_lines
from nichescope.sources.run_log import read_log, record_run
from nichescope.sources.store import Store
from nichescope.sources.tables import PRODUCT_META, REVIEW_EVENTS, read_runs, read_table

RAW = ("parent_asin string, asin string, timestamp bigint, rating double, verified_purchase boolean, user_id string, "
       "title string, text string, helpful_vote bigint")
IN_2020, IN_2010 = 1_590_000_000_000, 1_270_000_000_000


def raw_reviews(spark):
    # Reviews made up for the test: a target, another product, one without product, one outside the period.
    return spark.createDataFrame([
        ("A", "a", IN_2020, 5.0, True, "u", "t", "good", 1), ("B", "b", IN_2020, 1.0, None, "u", "t", "bad", 0),
        (None, "c", IN_2020, 2.0, True, "u", "t", "lost", 0), ("A", "a", IN_2010, 5.0, True, "u", "t", "old", 0)], RAW)


def test_review_ingest_records_its_counts(spark, tmp_path):
    universe = spark.createDataFrame([("A",), ("Z",)], "parent_asin string")
    slim, full = f"{tmp_path}/slim", f"{tmp_path}/full"
    assert ingest.run_review_ingest(raw_reviews(spark), universe, slim, full) == {
        "rows_scanned": 4, "rows_in_period": 3, "rows_full_niche": 1, "slim_rows": 3, "full_rows": 1}
    assert sorted(str(r["parent_asin"]) for r in spark.read.parquet(slim).collect()) == ["A", "B", "None"]
    assert [r["text"] for r in spark.read.parquet(full).collect()] == ["good"]


def test_no_target_leaves_an_empty_full_text_table(spark, tmp_path):
    none = spark.createDataFrame([], "parent_asin string")
    ingest.run_review_ingest(raw_reviews(spark), none, f"{tmp_path}/slim", f"{tmp_path}/full")
    full = spark.read.parquet(f"{tmp_path}/full")
    assert full.columns == ingest.FULL_COLUMNS and full.count() == 0


def test_product_ingest_records_its_counts(spark, sf_small, tmp_path):
    products = read_table(spark, sf_small, PRODUCT_META)
    stats = ingest.run_product_ingest(products, f"{tmp_path}/products")
    assert stats["rows_in"] == stats["rows_out"] == products.count()
    assert 0 < stats["price_parse_rate"] <= 1
    assert ingest.run_product_ingest(products.limit(0), f"{tmp_path}/none") == {"rows_in": 0, "rows_out": 0, "price_parse_rate": 0.0}


def test_log_keeps_one_record_a_run(spark, sf_small, tmp_path):
    log = {(r["run"], r["measure"]): r["value"] for r in warehouse.run_full_ingest(spark, sf_small).collect()}
    reviews = read_table(spark, sf_small, REVIEW_EVENTS)
    assert log["reviews", "rows_scanned"] == reviews.count() > log["reviews", "rows_in_period"] == log["reviews", "slim_rows"] > 0
    assert log["universe", "n_products"] == warehouse.run_target_universe(spark, sf_small).count()
    assert {run for run, _ in log} == {"meta", "universe", "reviews"} and len(log) == 3 + 5 + 5

    store = Store(spark, str(tmp_path))
    record_run(store, "a", "r1", {"x": 1, "y": 2})
    record_run(store, "b", "r1", {"x": 3})
    record_run(store, "a", "r2", {"x": 4})
    rows = read_log(store).collect()
    assert sorted((r["run"], r["measure"], r["value"], r["source_revision"]) for r in rows) == [("a", "x", 4.0, "r2"), ("b", "x", 3.0, "r1")]
    assert all(r["finished_at"] for r in rows)


def test_first_rows_of_several_files(spark, tmp_path):
    for i in range(3):
        spark.range(i * 10, i * 10 + 10, numPartitions=1).write.mode("append").parquet(f"{tmp_path}/t")
    for name, want in (("one", 4), ("two", 15), ("all", 99)):
        rows = ingest.first_rows(spark, f"{tmp_path}/t", want).orderBy("row_index").collect()
        assert [r["row_index"] for r in rows] == list(range(1, min(want, 30) + 1)), name
        assert len({r["id"] for r in rows}) == len(rows)


def test_staging_reads_old_and_new_runs_together(spark, tmp_path):
    slim = ingest.slim_reviews(raw_reviews(spark))
    slim.drop("user_id", "timestamp_ms").write.parquet(f"{tmp_path}/old/reviews_slim")
    slim.select(*reversed(slim.columns)).write.parquet(f"{tmp_path}/new/reviews_slim")
    slim.limit(1).write.parquet(f"{tmp_path}/new/reviews_slim_sample")
    rows = read_runs(spark, str(tmp_path), "reviews_slim")
    assert rows.groupBy("source_run").count().orderBy("source_run").collect() == [("new", 3), ("old", 3)]
    assert rows.where("source_run = 'old'").select("user_id").distinct().collect() == [(None,)]
    assert read_runs(spark, str(tmp_path), "reviews_slim", sample=True).count() == 1
    staged = staging.stage_reviews_slim(rows)
    assert sorted((r["parent_asin"], r["source_user_id"] or "") for r in staged.collect()) == [
        ("A", ""), ("A", "u"), ("B", ""), ("B", "u")]
    with pytest.raises(ValueError):
        read_runs(spark, f"{tmp_path}/none", "reviews_slim")


def test_sample_run_takes_the_first_rows(spark, sf_mid):
    sample = warehouse.run_sample(spark, sf_mid)
    first = (read_table(spark, sf_mid, REVIEW_EVENTS).select("asin", "timestamp", F.col("_metadata.row_index").alias("at"))
             .where(F.col("at") < DEFAULT.sample_reviews))
    assert sample.agg(F.max("row_index")).first()[0] <= DEFAULT.sample_reviews
    matched = sample.join(first, F.col("at") + 1 == F.col("row_index"))
    assert matched.where(F.col("timestamp_ms") == F.col("timestamp")).count() == sample.count() > 0


def test_json_lines_give_the_same_tables(spark, sf_small, tmp_path):
    products, reviews = read_table(spark, sf_small, PRODUCT_META), raw_reviews(spark)
    products.write.json(f"{tmp_path}/products")
    reviews.write.json(f"{tmp_path}/reviews")
    # A line cut off in the middle, made up for the test.
    spark.createDataFrame([('{"parent_asin": "A", "ti',)], "value string").write.mode("append").text(f"{tmp_path}/products")
    again = ingest.ingest_products(read_json_lines(spark, f"{tmp_path}/products", PRODUCT_FIELDS))
    flat = ingest.ingest_products(products)
    assert again.count() == flat.count() > 0
    assert again.exceptAll(flat).isEmpty()
    slim = ingest.slim_reviews(read_json_lines(spark, f"{tmp_path}/reviews"))
    assert slim.exceptAll(ingest.slim_reviews(reviews)).isEmpty() and slim.count() == 3
