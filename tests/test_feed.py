"""The tolerant feed scan: against reference SQL on two data sets, and on
hand-written lines covering each kind of dirt."""

from __future__ import annotations

import pytest

from nichescope.plans.warehouse import jsonl_scan_table
from nichescope.sources.feed import line_counts, scan_feed
from nichescope.sources.feed_sql import JSONL_SCAN_SQL
from tests.oracle import assert_matches, duck_connection


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_scan_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(jsonl_scan_table(spark, data_dir), duck_connection(data_dir), JSONL_SCAN_SQL)


# Feed lines made up for the test.
LINES = [
    (1, '{"parent_asin": "B1", "asin": "B1a", "timestamp": 1690000000000, "rating": 4.0, '
        '"verified_purchase": true, "title": "t", "text": "ok", "helpful_vote": 2, "user_id": "A1"}'),
    (2, '{"parent_asin": "B2", "rating": "4.0", "timestamp": "1690000000000", "helpful_vote": "3"}'),
    (3, '{"parent_asin": "B3", "rating": null, "timestamp": 1690000000000123, "images": [1, 2]}'),
    (4, '{"parent_asin": "B4", "text": "caf\\u00e9 \\u65e5\\u672c", "rating": "five"}'),
    (5, '{"parent_asin": "B5", "asin": "B0SS'),
    (6, ""),
    (7, "   "),
    (8, '#{"parent_asin": "B6"}'),
    (9, "not json at all"),
    (10, '  {"parent_asin": "B7", "verified_purchase": "false"}  '),
    (11, "[1, 2, 3]"),
]


def test_scan_reads_each_field_on_its_own(spark):
    lines = spark.createDataFrame([("f1", n, v) for n, v in LINES], "file_name string, line_no bigint, value string")
    rows = {r["line_no"]: r for r in scan_feed(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 10]
    assert rows[1]["rating"] == 4.0 and rows[1]["verified_purchase"] is True and rows[1]["helpful_vote"] == 2
    assert rows[2]["rating"] == 4.0 and rows[2]["timestamp"] == 1690000000000 and rows[2]["helpful_vote"] == 3
    assert rows[2]["asin"] is None and rows[2]["verified_purchase"] is None
    assert rows[3]["rating"] is None and rows[3]["timestamp"] == 1690000000000123
    assert rows[4]["text"] == "café 日本" and rows[4]["rating"] is None
    assert rows[10]["verified_purchase"] is False
    counts = line_counts(lines).first()
    assert (counts["lines_scanned"], counts["lines_blank"], counts["lines_malformed"], counts["rows_parsed"]) == (
        11, 2, 4, 5)


def test_conditions_on_fields_do_not_parse_the_line_again(spark):
    lines = spark.range(3).selectExpr("'f1' AS file_name", "id AS line_no", "concat('{\"rating\": ', id, '}') AS value")
    parses = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    scanned = scan_feed(lines)
    assert 0 < parses(scanned) == parses(scanned.where("rating > 1 and timestamp > 5 and rating < 9").selectExpr("timestamp + 1", "rating * timestamp"))


def test_repeated_lines_give_one_row_each(spark):
    line = LINES[0][1]
    lines = spark.createDataFrame([("f1", 1, line), ("f2", 1, line)], "file_name string, line_no bigint, value string")
    assert scan_feed(lines).count() == 2


def test_only_a_single_object_is_a_record(spark):
    # Made-up lines: an object with something behind it is junk, one that repeats a key is not.
    lines = ['{"rating": 1} junk', '{"rating": 1}{"rating": 2}', '{"rating": 1},', '{"rating": 1}, 1', '{"rating": 1}, {}',
             '{"rating": 3, "rating": 4}', ' {"rating": 5} ', '[{"rating": 1}]', '{"rating": 1']
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    assert {r["line_no"]: r["rating"] for r in scan_feed(table).collect()} == {5: 4.0, 6: 5.0}
    assert line_counts(table).first()["lines_malformed"] == 7
