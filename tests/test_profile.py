"""Data-quality profile, exploratory rollups and niche indicators against
their reference SQL, on two data sets."""

from __future__ import annotations

import pytest

from nichescope.plans import opportunity, profile
from nichescope.plans import profile_sql as sql
from tests.oracle import assert_matches, duck_connection

CASES = [
    ("quality_nulls", profile.quality_nulls_table, sql.QUALITY_NULLS_SQL),
    ("quality_dates", profile.quality_dates_table, sql.QUALITY_DATES_SQL),
    ("quality_ratings", profile.quality_ratings_table, sql.QUALITY_RATINGS_SQL),
    ("quality_dups", profile.quality_dups_table, sql.QUALITY_DUPS_SQL),
    ("eda_year", profile.eda_year_table, sql.EDA_YEAR_SQL),
    ("eda_month", profile.eda_month_table, sql.EDA_MONTH_SQL),
    ("eda_cohort", profile.eda_cohort_table, sql.EDA_COHORT_SQL),
    ("eda_hist", profile.eda_hist_table, sql.EDA_HIST_SQL),
    ("rolling_demand", opportunity.rolling_demand_table, sql.ROLLING_DEMAND_SQL),
    ("niche_indicators", opportunity.niche_indicators_table, sql.NICHE_INDICATORS_SQL),
    ("eda_thin", opportunity.thin_niche_table, sql.EDA_THIN_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck_connection(data_dir), reference)
