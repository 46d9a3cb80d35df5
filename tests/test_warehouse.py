"""Warehouse tables against their reference SQL, on two data sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nichescope.plans import staging
from nichescope.plans import warehouse as wh
from nichescope.sources.tables import deal_out


def test_kept_launches_start_from_their_written_table(spark, monkeypatch):
    monkeypatch.setattr(wh.Warehouse, "launch", property(lambda self: self.spark.range(5).repartition(2)))
    launch = wh.SharedWarehouse(spark, "unused").launch
    plan = launch._jdf.queryExecution().executedPlan().toString()
    assert "parquet" in plan and "Exchange" not in plan and "InMemoryTableScan" not in plan
    assert launch.count() == 5


def test_full_texts_are_sorted_after_their_shuffle(spark):
    full = spark.createDataFrame([], "parent_asin string, asin string, date string, rating double, verified_purchase boolean, "
                                     "user_id string, review_title string, text string, helpful_vote bigint")
    plan = staging.stage_reviews_full(full)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_larger_files_are_dealt_into_more_parts(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "id % 50 as product").write.parquet(f"{tmp_path}/rows 1")
    dealt = deal_out(spark.read.parquet(f"{tmp_path}/rows 1"), ["product"], bytes_per_part=2_000)
    assert dealt.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = dealt.withColumn("part", F.spark_partition_id()).groupBy("product").agg(F.count_distinct("part").alias("n"))
    assert parts.count() == parts.where("n = 1").count() == 50


def test_review_texts_are_not_sorted_for_the_join_with_the_targets(spark, sf_small, capsys):
    wh.Warehouse(spark, sf_small).full.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [parent_asin" in plan and "SortMergeJoin [parent_asin" not in plan
