"""Evaluation of scored launches: curves, threshold choice, metrics,
bootstrap interval, calibration and segment rates.

Every function takes a scored set (``score``, ``label`` and the row key) and
works through the distinct-score kernel of ``nichescope.operators.curves``.
The jobs at the bottom evaluate a deterministic stand-in score, so that the
evaluation operators can be checked exactly without a trained model; the
settlement model feeds the same functions with its predicted probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from nichescope.operators import curves
from nichescope.operators.quantiles import exact_quantiles
from nichescope.plans.cohort import settled_label, stand_in_scores
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings

BOOTSTRAP = "ap double, ap_lo double, ap_hi double, n_used int"
# Score ranges that the bootstrap works on side by side.
SCORE_RANGES = 64


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision, base rate and row count."""
    ap = curves.average_precision(curves.cumulative(curves.score_counts(scored)))
    return ap.select("average_precision",
                     (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).alias("base_rate"),
                     (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Mann-Whitney ROC-AUC and the class sizes."""
    auc = curves.roc_auc(curves.cumulative(curves.score_counts(scored)))
    return auc.select("roc_auc", F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision-recall points per distinct score, with lift."""
    return curves.pr_points(curves.cumulative(curves.score_counts(scored)))


def threshold_candidates(scored: DataFrame, settings: Settings = DEFAULT) -> list[float]:
    """Quantiles of the scores at evenly spaced levels (linear
    interpolation), duplicates removed, ascending.  A bounded list."""
    lo, hi, n = settings.threshold_levels
    levels = [float(x) for x in np.linspace(lo, hi, n)]
    return sorted({x for x in exact_quantiles(scored, {"score": levels})["score"] if x is not None})


def mcc_threshold(scored_valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The first candidate threshold reaching the largest Matthews
    correlation on the validation set; 0.5 with no candidates."""
    spark = scored_valid.sparkSession
    candidates = threshold_candidates(scored_valid, settings)
    if not candidates:
        return spark.createDataFrame([(0.5, 0.0)], "threshold double, mcc double")
    conf = curves.confusion_at(curves.score_counts(scored_valid), candidates)
    scored = conf.select("threshold", curves.mcc(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("mcc"))
    # One row per candidate (at most threshold_levels[2]): pick the best.
    best = Window.partitionBy().orderBy(F.col("mcc").desc(), F.col("threshold"))
    return scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


def classifier_metrics(scored_test: DataFrame, threshold: float) -> DataFrame:
    """Confusion counts and metrics at ``threshold``, Brier score, base
    rate."""
    pred = F.col("score") >= F.lit(threshold)
    y = F.col("label") == 1
    agg = scored_test.agg(
        F.count(F.when(pred & y, 1)).alias("tp"), F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & y, 1)).alias("fn"), F.count(F.when(~pred & ~y, 1)).alias("tn"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"),
        F.avg(F.col("label").cast("double")).alias("base_rate"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    return agg.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
        precision.alias("precision"), recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0)).alias("f1"),
        curves.mcc(tp, fp, fn, tn).alias("mcc"), "brier", "base_rate")


def _replicate_weights(table: pa.Table, replicates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the positives and negatives of each score (rows), best score
    first, in every replicate (columns).  They depend on seed and score alone."""
    order = np.argsort(-table.column("score").to_numpy())
    score, pos, neg = (table.column(c).to_numpy()[order] for c in ("score", "pos", "neg"))
    draws = [np.random.Generator(np.random.Philox(key=np.array([seed, bits], np.uint64))).poisson([[p], [n]], (2, replicates))
             for bits, p, n in zip(score.view(np.uint64).tolist(), pos, neg, strict=True)]
    drawn = np.array(draws, float).reshape(-1, 2, replicates)
    return drawn[:, 0], drawn[:, 1]


def pr_auc_bootstrap(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Average precision with a bootstrap interval.

    In each replicate every row has an independent Poisson(1) weight (the
    Poisson bootstrap).  The weights of rows with the same score and label add
    up to a Poisson number too, so one draw serves them all, and the replicates
    are columns of a small matrix instead of copies of the rows.  Scores are
    dealt into ranges: a first pass sums up each range, a second one adds its
    share of the average precision, given what lies above it.  Replicates
    holding one class are skipped; the interval is the 2.5th and 97.5th
    percentile of the others.
    """
    n, seed = settings.bootstrap_resamples, settings.seed
    counts = curves.score_counts(scored).withColumn("range", F.floor(F.col("score") * SCORE_RANGES)).persist()

    def sums(table: pa.Table) -> pa.Table:
        pos, neg = _replicate_weights(table, n, seed)
        return pa.table({"range": table.column("range")[:1], "pos": [pos.sum(axis=0)], "neg": [neg.sum(axis=0)]})

    try:
        # One row for each range, with a number for each replicate.
        totals = sorted(counts.groupBy("range").applyInArrow(sums, "range long, pos array<double>, neg array<double>").collect(), reverse=True)
        if not totals:
            return scored.sparkSession.createDataFrame([(None, None, None, 0)], BOOTSTRAP)
        pos, neg = (np.cumsum([r[c] for r in totals], axis=0) for c in ("pos", "neg"))
        above = {r["range"]: (p - r["pos"], q - r["neg"]) for r, p, q in zip(totals, pos, neg, strict=True)}

        def shares(table: pa.Table) -> pa.Table:
            own_pos, own_neg = _replicate_weights(table, n, seed)
            more_pos, more_neg = above[table.column("range")[0].as_py()]
            hits, misses = more_pos + own_pos.cumsum(axis=0), more_neg + own_neg.cumsum(axis=0)
            return pa.table({"share": [(own_pos * hits / np.maximum(hits + misses, 1)).sum(axis=0)]})

        parts = counts.groupBy("range").applyInArrow(shares, "share array<double>").collect()
        whole = curves.average_precision(curves.cumulative(counts.select("score", "pos", "neg"))).first()["average_precision"]
    finally:
        counts.unpersist()
    used = (pos[-1] > 0) & (neg[-1] > 0)
    values = np.sum([r["share"] for r in parts], axis=0)[used] / pos[-1][used]
    low, high = np.quantile(values, [0.025, 0.975]).tolist() if len(values) else (None, None)
    return scored.sparkSession.createDataFrame([(whole, low, high, len(values))], BOOTSTRAP)


def calibration(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Equal-frequency score bins (exact quantile edges, duplicates dropped,
    right-closed, lowest edge in the first bin) with mean score, actual rate
    and size."""
    levels = [i / settings.calibration_bins for i in range(settings.calibration_bins + 1)]
    edges = sorted({x for x in exact_quantiles(scored, {"score": levels})["score"] if x is not None})
    # Bin number = edges strictly below the score (at least 1).
    below = [(F.lit(edge) < F.col("score")).cast("int") for edge in edges]
    bin_no = F.greatest(sum(below, F.lit(0)), F.lit(1)).cast("int")
    return (scored.groupBy(bin_no.alias("bin"))
            .agg(F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("actual_rate"),
                 F.count(F.lit(1)).alias("n")))


EARLY_TIERS = ("0", "1-2", "3-9", "10-29", "30+")


def early_review_tier(reviews_90d: F.Column) -> F.Column:
    """'0', '1-2', '3-9', '10-29' or '30+' early reviews."""
    r = reviews_90d
    return (F.when(r <= 0, "0").when(r <= 2, "1-2").when(r <= 9, "3-9").when(r <= 29, "10-29").otherwise("30+"))


def segment_rates(scored: DataFrame) -> DataFrame:
    """Actual and predicted rates by early-review tier."""
    return (scored.groupBy(early_review_tier(F.col("reviews_90d")).alias("tier"))
            .agg(F.avg(F.col("label").cast("double")).alias("actual_rate"), F.avg("score").alias("mean_score"),
                 F.count(F.lit(1)).alias("n")))


def reliability(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """breakdown, bin, n, actual_rate, mean_pred: the calibration bins
    ('score') and the early-review tiers numbered from 1 ('tier')."""
    tier_no = F.array_position(F.array(*[F.lit(t) for t in EARLY_TIERS]), F.col("tier")).cast("int")
    columns = ["n", "actual_rate", F.col("mean_score").alias("mean_pred")]
    by_score = calibration(scored, settings).select(F.lit("score").alias("breakdown"), "bin", *columns)
    return by_score.unionByName(
        segment_rates(scored).select(F.lit("tier").alias("breakdown"), tier_no.alias("bin"), *columns))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def _scored(spark: SparkSession, data_dir: str, year: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    wh = shared_warehouse(spark, data_dir, settings)
    return stand_in_scores(wh.launch, settled_label(wh.launch, settings), year or settings.test_year)


def average_precision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_precision(_scored(spark, data_dir))


def roc_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_scored(spark, data_dir))


def pr_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_curve(_scored(spark, data_dir))


def mcc_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mcc_threshold(_scored(spark, data_dir, DEFAULT.valid_year))


def classifier_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    threshold = mcc_threshold(_scored(spark, data_dir, DEFAULT.valid_year)).first()["threshold"]
    return classifier_metrics(_scored(spark, data_dir), threshold)


def pr_auc_bootstrap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_auc_bootstrap(_scored(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration(_scored(spark, data_dir))


def segment_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_rates(_scored(spark, data_dir))
