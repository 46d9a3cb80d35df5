"""Column expressions on hand-written edge values."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from nichescope.functions.columns import (
    category_leaf,
    clean_price,
    epoch_to_date,
    in_period_raw,
    whole_phrase_pattern,
)


def test_clean_price(spark):
    cases = [("12.99", 12.99), ("$12.99", 12.99), ("from $9.99", 9.99), ("$1,299.00", 1299.0), ("0", None),
             ("-3 5", None), ("", None), (None, None), ("call us", None), ("$5 - $9", 5.0), ("  7 ", 7.0)]
    df = spark.createDataFrame(cases, "raw string, want double")
    got = df.select("want", clean_price("raw").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_epoch_to_date_and_period(spark):
    cases = [(1690000000000, "2023-07-22"), (1690000000000123, "2023-07-22"), (None, None),
             (1420070400000, "2015-01-01"), (1420070399999, "2014-12-31")]
    df = spark.createDataFrame(cases, "ts bigint, want string")
    rows = df.select("want", F.date_format(epoch_to_date("ts"), "yyyy-MM-dd").alias("got"),
                     in_period_raw(F.col("ts"), "2015-01-01", "2023-09-30").alias("kept")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]
    assert [r["kept"] for r in rows] == [True, True, None, True, False]


def test_category_leaf(spark):
    cases = [("Home > Shelves > Floating Shelves", "Floating Shelves"), ("Home > ", None), ("", None),
             ("Single", "Single"), ("A >  Padded  ", "Padded")]
    df = spark.createDataFrame(cases, "path string, want string")
    rows = df.select("want", category_leaf("path").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_whole_phrase_matching_is_unicode_aware(spark):
    pattern = "(?i)" + whole_phrase_pattern(["screw", "mount", "flimsy"])
    # Review texts made up for the test.
    cases = [("a loose screw here", True), ("two screws missing", False), ("the mountain view", False),
             ("émount bracket", False), ("Flimsy!", True), ("wall-mount kit", True), ("screw_driver", False)]
    df = spark.createDataFrame(cases, "text string, want boolean")
    rows = df.select("want", F.col("text").rlike(pattern).alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]
    assert re.compile(r"\w").match("é")
