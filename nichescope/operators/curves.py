"""Score-curve statistics of a scored, labelled set, computed at scale.

A cumulative sum over all predictions in score order is the heart of
average precision, ROC-AUC and the precision-recall curve.  Written as one
window over the whole table it would run in a single task; here it is done
in three bounded steps:

1. rows are reduced to one row per distinct score (positive and negative
   weight), optionally per group key (a bootstrap replicate, a shuffled
   feature);
2. distinct scores are cut into value buckets, floor(score × buckets), a
   monotone map, so bucket order is score order; per-bucket totals
   (buckets × groups rows for scores in [0, 1]) get their prefix sums from
   a window over that small table;
3. each bucket's rows get their running sums from a window inside the
   bucket, plus the bucket's prefix.

For probabilities a window partition holds the distinct scores of one
1/buckets-wide range, never the whole table.  Ties are grouped: all rows
sharing a score enter the curve together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BUCKETS = 4096


def score_counts(df: DataFrame, score: str = "score", label: str = "label", weight: str | None = None,
                 keys: list[str] | None = None) -> DataFrame:
    """One row per (keys, score): positive and negative weight."""
    keys = keys or []
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label).cast("double")
    return df.groupBy(*keys, F.col(score).alias("score")).agg(
        F.sum(w * y).alias("pos"), F.sum(w * (1 - y)).alias("neg"))


def cumulative(counts: DataFrame, keys: list[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add cum_pos and cum_neg: weight with score >= this score (ties
    included), per group of ``keys``."""
    keys = keys or []
    bucketed = counts.withColumn("_bucket", F.floor(F.col("score") * F.lit(float(buckets))))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bp").over(higher), F.lit(0.0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(higher), F.lit(0.0)).alias("_on"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (bucketed.join(offsets, [*keys, "_bucket"])
            .select(*keys, "score", "pos", "neg",
                    (F.sum("pos").over(inside) + F.col("_op")).alias("cum_pos"),
                    (F.sum("neg").over(inside) + F.col("_on")).alias("cum_neg")))


def average_precision(curve: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Step-wise average precision Σ (R_k - R_{k-1}) P_k over distinct
    scores, descending; NULL without positives.  Also the totals."""
    keys = keys or []
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = curve.groupBy(*keys).agg(F.sum(F.col("pos") * precision).alias("_s"),
                                   F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(*keys, F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).alias("average_precision"),
                      "n_pos", "n_neg")


def roc_auc(curve: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mann-Whitney ROC-AUC with ties counting one half; NULL when a class
    is empty."""
    keys = keys or []
    above = F.col("cum_pos") - F.col("pos")
    agg = curve.groupBy(*keys).agg(F.sum(F.col("neg") * (above + 0.5 * F.col("pos"))).alias("_s"),
                                   F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(*keys, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                    F.col("_s") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
                      "n_pos", "n_neg")


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row ``totals`` table to every row: an
    equi-join on a constant key with the single row broadcast."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def pr_points(curve: DataFrame) -> DataFrame:
    """Precision, recall, lift over the base rate and predicted count at
    every distinct score threshold."""
    totals = curve.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    n_pred = F.col("cum_pos") + F.col("cum_neg")
    precision = F.col("cum_pos") / n_pred
    base = F.col("_P") / (F.col("_P") + F.col("_N"))
    return (attach_totals(curve, totals)
            .select(F.col("score").alias("threshold"), precision.alias("precision"),
                    F.when(F.col("_P") > 0, F.col("cum_pos") / F.col("_P")).alias("recall"),
                    F.when(base > 0, precision / base).alias("lift"),
                    n_pred.cast("bigint").alias("n_predicted")))


def mcc(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Matthews correlation, 0 when undefined."""
    num = tp * tn - fp * fn
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_at(counts: DataFrame, thresholds: list[float]) -> DataFrame:
    """tp, fp, fn, tn for each threshold (predict positive when score >=
    threshold), from the distinct-score table.  The threshold list is a
    bounded parameter; each score row is exploded only to the thresholds it
    passes."""
    if not thresholds:
        return counts.sparkSession.createDataFrame([], "threshold double, tp double, fp double, fn double, tn double")
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    passed = (counts.select("pos", "neg", F.explode(F.filter(ts, lambda t: t <= F.col("score"))).alias("threshold"))
              .groupBy("threshold").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")))
    grid = counts.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return (attach_totals(grid.join(passed, "threshold", "left"), totals)
            .select("threshold", F.coalesce("tp", F.lit(0.0)).alias("tp"), F.coalesce("fp", F.lit(0.0)).alias("fp"),
                    (F.col("_P") - F.coalesce("tp", F.lit(0.0))).alias("fn"),
                    (F.col("_N") - F.coalesce("fp", F.lit(0.0))).alias("tn")))
