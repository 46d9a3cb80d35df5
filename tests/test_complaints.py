"""Complaint mining against its reference SQL on two data sets, and the
audit sample by its promised properties."""

from __future__ import annotations

import pytest

from nichescope.plans import complaints, profile
from nichescope.plans import complaints_sql as sql
from tests.oracle import assert_matches, duck_connection

CASES = [
    ("top_low_niches", complaints.top_low_niches_table, sql.TOP_LOW_NICHES_SQL),
    ("low_reviews", complaints.low_reviews_table, sql.LOW_REVIEWS_SQL),
    ("focus_reviews", complaints.focus_reviews_table, sql.FOCUS_REVIEWS_SQL),
    ("aspect_tag", complaints.aspect_tag, sql.ASPECT_TAG_SQL),
    ("aspect_prevalence", complaints.aspect_prevalence_table, sql.ASPECT_PREVALENCE_SQL),
    ("aspect_lift", complaints.aspect_lift_table, sql.ASPECT_LIFT_SQL),
    ("aspect_trend", complaints.aspect_trend_table, sql.ASPECT_TREND_SQL),
    ("aspect_rank", complaints.aspect_rank_table, sql.ASPECT_RANK_SQL),
    ("aspect_priority", complaints.aspect_priority_table, sql.ASPECT_PRIORITY_SQL),
    ("aspect_examples", complaints.aspect_examples_table, sql.ASPECT_EXAMPLES_SQL),
    ("eda_focus_low", profile.eda_focus_low_table, sql.EDA_FOCUS_LOW_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck_connection(data_dir), reference)


def test_audit_sample_counts_and_pools(spark, sf_mid):
    con = duck_connection(sf_mid)
    pools = con.sql(sql.over_complaints(
        "SELECT aspect, parent_asin, user_id FROM focus_pairs WHERE rating <= 2 AND tagged")).fetchall()
    n_aspects = con.sql("SELECT count(DISTINCT aspect) FROM aspect_phrases").fetchall()[0][0]
    k = max(1, 60 // n_aspects)
    rows = complaints.audit_sample_table(spark, sf_mid).collect()
    again = complaints.audit_sample_table(spark, sf_mid).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    pool = {}
    for a, p, u in pools:
        pool.setdefault(a, set()).add((p, u))
    for a, members in pool.items():
        got = [r for r in rows if r["aspect"] == a]
        assert len(got) == min(k, len(members))
        assert all((r["parent_asin"], r["user_id"]) in members for r in got)


REVIEWS = ("parent_asin string, user_id string, text string, rating double, review_title string, clean_text string, "
           "helpful_vote int, aspects array<string>")


def test_tagged_texts_are_sorted_after_their_shuffle(spark):
    reviews = spark.createDataFrame([], REVIEWS)
    tagged = complaints.aspect_tag_table(reviews, reviews, complaints.AspectDictionary({"x": ("broken",)}))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_examples_are_chosen_without_their_whole_texts(spark):
    plan = complaints.aspect_examples(spark.createDataFrame([], REVIEWS))._jdf.queryExecution().executedPlan().toString()
    assert "clean_text" not in plan[:plan.index("Generate")]
