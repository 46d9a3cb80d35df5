"""Settlement models by their properties: the logistic model against an
exact optimum of its objective, repeatable boosted trees, a bundle that
reloads to the same predictions, and the shapes of the derived tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nichescope.plans import cohort, models
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT
from nichescope.sources.store import Store


@pytest.fixture(scope="module")
def fitted(spark, sf_mid):
    return models.fitted(spark, sf_mid)


def _newton(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise sum w_i logloss_i + 0.5 |beta|^2 (intercept free) exactly."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen * beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_model_is_the_exact_optimum(fitted):
    model, labelled = fitted
    prep = model.prep
    train = labelled.where(F.col("split") == "train")
    cols = [prep.standardised(f).alias(f) for f in models.FEATURES]
    rows = train.select(*cols, "settled").toPandas()
    x = rows[models.FEATURES].to_numpy(float)
    y = rows["settled"].to_numpy(float)
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    w = np.where(y == 1, len(y) / (2 * n_pos), len(y) / (2 * n_neg))
    beta = _newton(x, y, w)
    test = labelled.where(F.col("split") == "test")
    got = model.score_logreg(test).select(*cols, "pred_prob").toPandas()
    xt = np.hstack([got[models.FEATURES].to_numpy(float), np.ones((len(got), 1))])
    exact = 1 / (1 + np.exp(-xt @ beta))
    assert np.max(np.abs(exact - got["pred_prob"].to_numpy())) < 0.02


def test_models_start_from_a_written_cohort(spark, sf_mid):
    assert models.baseline(spark, sf_mid).cohort.inputFiles()


def test_boosted_trees_repeat_exactly(spark, sf_mid, fitted):
    model, labelled = fitted
    again = models.fit_gbt(labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "valid"),
                           model.prep)
    test = labelled.where(F.col("split") == "test")
    a = {r["parent_asin"]: r["pred_prob"] for r in model.score_gbt(test).collect()}
    b = {r["parent_asin"]: r["pred_prob"] for r in models.probability(again, models.tree_inputs(test, model.prep)).collect()}
    assert a == b


def test_few_training_rows_take_few_tasks(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("parent_asin"))
    assert models.ordered(rows, DEFAULT, 1000).rdd.getNumPartitions() == 4
    assert models.ordered(rows, DEFAULT, 2_000_000).rdd.getNumPartitions() == 10


def test_boosting_stops_after_the_best_round():
    assert models.best_round([0.2, 0.5, 0.4, 0.5, 0.3, 0.9], patience=3) == (2, True)
    assert models.best_round([0.2, 0.5, 0.4, 0.6, 0.3, 0.9], patience=3) == (6, False)
    assert models.best_round([0.4], patience=3) == (1, False)


def test_scores_by_round_end_at_the_scores_of_the_model(fitted):
    model, labelled = fitted
    valid = models.tree_inputs(labelled.where(F.col("split") == "valid"), model.prep)
    rounds = models.scores_by_round(model.gbt, valid.select("settled", "features"))
    last = [r["score"] for r in rounds.where(F.col("round") == model.gbt.getNumTrees).collect()]
    whole = [r["pred_prob"] for r in models.probability(model.gbt, valid).collect()]
    assert sorted(last) == pytest.approx(sorted(whole))


def test_boosted_trees_rank_test_launches(fitted):
    model, labelled = fitted
    scored = models.test_predictions(model, labelled).select(F.col("settled").alias("label"), F.col("pred_prob").alias("score"))
    assert models.roc_auc(scored).first()["roc_auc"] > 0.8


def test_reliability_of_fitted_scores(spark, sf_mid, fitted):
    model, labelled = fitted
    rows = models.model_reliability_table(spark, sf_mid).collect()
    n = labelled.where(F.col("split") == "test").count()
    assert {part: sum(r["n"] for r in rows if r["breakdown"] == part) for part in ("score", "tier")} == {"score": n, "tier": n}


def test_bundle_round_trip(spark, sf_mid, fitted):
    rows = models.model_roundtrip_table(spark, sf_mid).collect()
    assert rows
    assert max(abs(r["pred_prob_saved"] - r["pred_prob_loaded"]) for r in rows) <= 1e-6


def test_settlement_job_returns_test_predictions(spark, sf_mid, fitted):
    out = models.run_settlement_model(spark, sf_mid)
    assert out.columns == ["parent_asin", "niche", "launch_year", "settled", "pred_prob"]
    rows = out.collect()
    assert rows and all(r["launch_year"] == DEFAULT.test_year and 0 <= r["pred_prob"] <= 1 for r in rows)
    assert len({r["parent_asin"] for r in rows}) == len(rows)
    model, _ = fitted
    assert set(model.metrics) >= {"logreg", "gbt"}


def test_leaks_change_labels_not_the_clean_model(spark, sf_mid, fitted):
    model, labelled = fitted
    rows = {r["label"]: r for r in models.run_leakage_audit(spark, sf_mid).collect()}
    scored = model.score_logreg(labelled.where(F.col("split") == "test")).select(F.col("settled").alias("label"), F.col("pred_prob").alias("score"))
    clean = rows["clean"]
    assert (clean["n_niches_changed"], clean["n_changed"]) == (0, 0)
    assert clean["roc_auc"] == pytest.approx(models.roc_auc(scored).first()["roc_auc"], abs=0.005)
    assert clean["average_precision"] == pytest.approx(models.average_precision(scored).first()["average_precision"], abs=0.005)
    assert rows["rating_gate"]["base_rate"] <= clean["base_rate"] and rows["both"]["base_rate"] <= rows["future_threshold"]["base_rate"]
    assert rows["both"]["n_niches_changed"] == rows["future_threshold"]["n_niches_changed"] and set(rows) == {"clean", "future_threshold", "rating_gate", "both"}


def test_launches_are_scored_with_the_saved_model(spark, sf_mid, fitted):
    predicted = {r["parent_asin"]: r["pred_prob"] for r in models.run_settlement_model(spark, sf_mid).collect()}
    saved = models.SettlementModel.load(spark, Store.of(spark, sf_mid).latest(models.BUNDLE))
    wh = shared_warehouse(spark, sf_mid)
    again = models.score_launches(saved, wh.launch.where(F.col("launch_year") == DEFAULT.test_year)).collect()
    assert {r["parent_asin"]: r["pred_prob"] for r in again} == pytest.approx(predicted, abs=1e-6)

    rows = models.score_new_launches(spark, sf_mid).collect()
    last = wh.daily.agg(F.max("review_date")).first()[0]
    young = [r for r in wh.dim.where("niche != 'OTHER_SMALL' and first_review_date is not null").collect()
             if 90 <= (last - r["first_review_date"]).days < 365]
    assert {r["parent_asin"] for r in rows} == {r["parent_asin"] for r in young} and len(rows) == len(young) > 0
    assert all(r["on_course"] == (r["pred_prob"] >= saved.threshold) and r["reviews_90d"] > 0 for r in rows)


def test_scoring_without_a_saved_model_is_an_error(spark, sf_mid, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.score_new_launches(spark, str(tmp_path))


def test_attribution_and_importance(spark, sf_mid, fitted):
    model, labelled = fitted
    attr = {r["feature"]: r for r in models.linear_attribution(model, labelled).collect()}
    assert set(attr) == set(models.FEATURES)
    coefs = dict(zip(models.FEATURES, model.logreg.coefficients.toArray()))
    for f, r in attr.items():
        assert r["mean_abs_contribution"] >= 0
        assert r["direction"] in (0, int(np.sign(coefs[f])))
    imp = {r["feature"]: r for r in models.permutation_importance(model, labelled).collect()}
    assert set(imp) == set(models.FEATURES)
    assert imp["log_reviews_90d"]["auc_drop"] > 0.05


def test_permuted_copies_permute_values(spark):
    rows = [(f"p{i}", float(i), float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "parent_asin string, a double, b double")
    copies = models.permuted_copies(df, ["a", "b"], 2, 7, block_rows=50).collect()
    for f in ("a", "b"):
        for rep in (0, 1):
            got = sorted(r[f] for r in copies if r["perm_feature"] == f and r["rep"] == rep)
            assert got == sorted(x[1 if f == "a" else 2] for x in rows)
    moved = [r for r in copies if r["perm_feature"] == "a" and r["rep"] == 0 and r["a"] != float(r["parent_asin"][1:])]
    assert len(moved) > 150


def test_whatif_grid(spark, sf_mid, fitted):
    rows = models.whatif_grid_table(spark, sf_mid).orderBy("reviews_90d").collect()
    assert [r["reviews_90d"] for r in rows] == list(range(81))
    first = [r["reviews_90d"] for r in rows if r["above"]]
    assert all(r["first_crossing"] == (first[0] if first else None) for r in rows)


def test_split_guard(spark):
    one_class = spark.createDataFrame([("train", 100, 0.0), ("valid", 50, 0.2), ("test", 50, 0.3)],
                                      "split string, n bigint, positive_rate double")
    with pytest.raises(ValueError):
        cohort.check_splits(one_class)
    small = spark.createDataFrame([("train", 100, 0.5), ("valid", 5, 0.2), ("test", 50, 0.3)],
                                  "split string, n bigint, positive_rate double")
    with pytest.raises(ValueError):
        cohort.check_splits(small)


def test_leakage_correlations_shape(spark, sf_mid):
    row = cohort.leakage_correlations(shared_warehouse(spark, sf_mid).launch).first()
    assert row["n"] > 2 and -1 <= row["corr_later"] <= 1


def test_backtest_of_the_test_year_agrees_with_the_logistic_model(spark, sf_mid, fitted):
    model, labelled = fitted
    rows = {r["test_year"]: r for r in models.settlement_backtest_table(spark, sf_mid).collect()}
    test = labelled.where(F.col("split") == "test")
    scored = model.score_logreg(test).select(F.col("settled").alias("label"), F.col("pred_prob").alias("score"))
    got = rows[DEFAULT.test_year]
    assert got["n_test"] == test.count()
    assert got["roc_auc"] == pytest.approx(models.roc_auc(scored).first()["roc_auc"])
    assert all(r["n_train"] >= DEFAULT.min_split_rows and -1 <= r["mcc"] <= 1 for r in rows.values())
