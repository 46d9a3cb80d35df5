"""Newcomer win rates against their reference SQL on two data sets, and the
niche score where all niches are small and where some are large."""

from __future__ import annotations

import pytest

from nichescope.plans import newcomer, opportunity
from nichescope.plans import opportunity_sql as sql
from tests.oracle import assert_matches, duck_connection

CASES = [
    ("newcomer_winrate", newcomer.newcomer_winrate_table, sql.NEWCOMER_WINRATE_SQL),
    ("winrate_summary", newcomer.winrate_summary_table, sql.WINRATE_SUMMARY_SQL),
    ("winrate_corr", newcomer.winrate_corr_table, sql.WINRATE_CORR_SQL),
    ("small_winners", newcomer.small_winners_table, sql.SMALL_WINNERS_SQL),
    ("focus_position", newcomer.focus_position_table, sql.FOCUS_POSITION_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck_connection(data_dir), reference)


INDICATORS = ("niche string, n_months bigint, recent_reviews bigint, prior_reviews bigint, avg_active_recent double, "
              "avg_top5_share double, low_rating_share double, new_products_recent bigint, contains_target int, "
              "hexagon_products bigint")


def test_small_niches_count_only_where_no_niche_is_large(spark):
    def scored(*sizes):
        rows = [(f"n{i}", months, 10, 5, active, 0.5, 0.1, 1, 0, 0) for i, (months, active) in enumerate(sizes)]
        return [r["niche"] for r in opportunity.niche_score(spark.createDataFrame(rows, INDICATORS)).collect()]

    assert scored((6, 20.0), (5, 30.0), (9, 19.0)) == ["n0"]
    assert scored((5, 30.0), (9, 19.0), (1, 1.0), (7, None), (7, 0.5)) == ["n0", "n1", "n2"]
    with pytest.raises(ValueError):
        scored((7, None))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name,job,reference", [
    ("niche_score", opportunity.niche_score_table, sql.NICHE_SCORE_SQL),
    ("scorecard", opportunity.scorecard_table, sql.SCORECARD_SQL),
    ("newcomer_winrate", newcomer.newcomer_winrate_table, sql.NEWCOMER_WINRATE_SQL),
    ("winrate_corr", newcomer.winrate_corr_table, sql.WINRATE_CORR_SQL),
], ids=["niche_score", "scorecard", "newcomer_winrate_scored", "winrate_corr_scored"])
def test_scored_niches_match_reference_sql(spark, data_root, name, job, reference, size):
    data_dir = f"{data_root}/{size}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), reference)
