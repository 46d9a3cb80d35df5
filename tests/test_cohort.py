"""Cohort label, features, split and the evaluation of the stand-in score
against their reference SQL, on two data sets."""

from __future__ import annotations

import pytest

from nichescope.plans import cohort, evaluation
from nichescope.plans import cohort_sql as sql
from tests.oracle import assert_matches, duck_connection

CASES = [
    ("settled_label", cohort.settled_label_table, sql.SETTLED_LABEL_SQL),
    ("cohort_features", cohort.cohort_features_table, sql.COHORT_FEATURES_SQL),
    ("leakage_corr", cohort.leakage_corr_table, sql.LEAKAGE_CORR_SQL),
    ("average_precision", evaluation.average_precision_table, sql.AVERAGE_PRECISION_SQL),
    ("roc_auc", evaluation.roc_auc_table, sql.ROC_AUC_SQL),
    ("pr_curve", evaluation.pr_curve_table, sql.PR_CURVE_SQL),
    ("mcc_threshold", evaluation.mcc_threshold_table, sql.MCC_THRESHOLD_SQL),
    ("classifier_metrics", evaluation.classifier_metrics_table, sql.CLASSIFIER_METRICS_SQL),
    ("calibration", evaluation.calibration_table, sql.CALIBRATION_SQL),
    ("segment_rates", evaluation.segment_rates_table, sql.SEGMENT_RATES_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), duck_connection(data_dir), reference)


def test_split_summary_matches_reference_sql(spark, sf_mid):
    assert_matches(cohort.split_summary_table(spark, sf_mid), duck_connection(sf_mid), sql.SPLIT_SUMMARY_SQL)
