"""Settlement models: a class-balanced logistic regression and boosted trees
over the point-in-time launch features, the threshold chosen on the
validation year, test evaluation, attribution, what-if scoring and a model
bundle that can be saved and loaded.

Preprocessing is fitted on the training split only: exact medians for
imputation, then means and population standard
deviations of the imputed inputs for standardisation.  It is applied as
column expressions, so the bundle needs only these numbers besides the two
fitted Spark ML models.

Training rows are hash-partitioned by product into a fixed number of
partitions and sorted inside each, so a rerun sees the same rows in the same
order and gives identical models.
"""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from nichescope.operators import curves
from nichescope.operators.quantiles import exact_quantiles
from nichescope.plans.cohort import SplitError, check_splits, cohort_features, settled_label, split_name, split_summary
from nichescope.plans.marts import mart_launch, young_launches
from nichescope.plans.evaluation import average_precision, classifier_metrics, mcc_threshold, reliability, roc_auc
from nichescope.plans.warehouse import shared_warehouse
from nichescope.session import checkpoint_root, run_folder
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.files import read_text, write_text
from nichescope.sources.store import Store

FEATURES = list(DEFAULT.model_features)
RAW_FEATURES = [f for f in FEATURES if f != "price_missing"]


def labelled_cohort(launch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Features, label and split of every launch in a split year."""
    labels = settled_label(launch, settings).select("parent_asin", "niche", "settled")
    return (cohort_features(launch).join(labels, "parent_asin")
            .withColumn("split", split_name(F.col("launch_year"), settings))
            .where(F.col("split").isNotNull()))


@dataclass
class Preprocessing:
    """Training medians, means and standard deviations per feature."""

    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str] = FEATURES) -> "Preprocessing":
        # Exact medians, then one row of moments of the imputed inputs.
        medians = {f: m[0] or 0.0 for f, m in exact_quantiles(train, {f: [0.5] for f in features}).items()}
        imputed = train.select(*[F.coalesce(F.col(f).cast("double"), F.lit(medians[f])).alias(f) for f in features])
        mom = imputed.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                          *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
        return cls(medians, {f: float(mom[f"m_{f}"]) for f in features},
                   {f: float(mom[f"s_{f}"] or 0.0) for f in features})

    def imputed(self, f: str) -> Column:
        return F.coalesce(F.col(f).cast("double"), F.lit(self.medians[f]))

    def standardised(self, f: str) -> Column:
        sd = self.stds[f]
        centred = self.imputed(f) - F.lit(self.means[f])
        return centred / F.lit(sd) if sd > 0 else centred * F.lit(0.0)

    def to_dict(self) -> dict:
        return {"medians": self.medians, "means": self.means, "stds": self.stds}

    @classmethod
    def from_dict(cls, d: dict) -> "Preprocessing":
        return cls(d["medians"], d["means"], d["stds"])


def _assemble(df: DataFrame, cols: list[Column], features: list[str]) -> DataFrame:
    named = df.select("*", *[c.alias(f"_x_{f}") for c, f in zip(cols, features)])
    out = VectorAssembler(inputCols=[f"_x_{f}" for f in features], outputCol="features").transform(named)
    return out.drop(*[f"_x_{f}" for f in features])


def linear_inputs(df: DataFrame, prep: Preprocessing, features: list[str] = FEATURES) -> DataFrame:
    """``features``: imputed, standardised inputs of the logistic model."""
    return _assemble(df, [prep.standardised(f) for f in features], features)


def tree_inputs(df: DataFrame, prep: Preprocessing, features: list[str] = FEATURES) -> DataFrame:
    """``features``: imputed inputs of the boosted trees (the missing-price
    flag keeps the information that price was imputed)."""
    return _assemble(df, [prep.imputed(f) for f in features], features)


def ordered(df: DataFrame, settings: Settings = DEFAULT, n_rows: int = 0) -> DataFrame:
    """Rows in a fixed layout: hash partitions by product, sorted inside.
    The partition count grows with the row count (at least
    ``model_partitions``, about ``model_rows_per_partition`` rows each), so
    the same data always gets the same layout."""
    parts = max(settings.model_partitions, -(-n_rows // settings.model_rows_per_partition))
    return df.repartition(parts, "parent_asin").sortWithinPartitions("parent_asin")


def class_weights(train: DataFrame) -> tuple[float, float, int, int]:
    """Balanced weights (n / (2 n_class)) for negatives and positives, and
    the class counts."""
    row = train.agg(F.count(F.when(F.col("settled") == 1, 1)).alias("p"),
                    F.count(F.when(F.col("settled") == 0, 1)).alias("n")).first()
    n_pos, n_neg = int(row["p"]), int(row["n"])
    total = n_pos + n_neg
    return total / (2.0 * n_neg), total / (2.0 * n_pos), n_pos, n_neg


def fit_logreg(train: DataFrame, prep: Preprocessing, settings: Settings = DEFAULT) -> LogisticRegressionModel:
    """Class-balanced L2 logistic regression with inverse strength 1.

    Spark minimises (1/Σw) Σ wᵢ lossᵢ + regParam/2 ‖β‖²; with regParam =
    1/Σw this is the objective Σ wᵢ lossᵢ + ½‖β‖² up to a constant factor.
    Balanced weights sum to the row count.  Inputs are standardised here,
    so Spark's own standardisation is off.
    """
    w_neg, w_pos, n_pos, n_neg = class_weights(train)
    data = linear_inputs(train, prep).withColumn(
        "_w", F.when(F.col("settled") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    lr = LogisticRegression(featuresCol="features", labelCol="settled", weightCol="_w",
                            regParam=1.0 / (n_pos + n_neg), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=200, tol=1e-8)
    return lr.fit(ordered(data, settings, n_pos + n_neg))


def scores_by_round(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """label, round and score: what the first ``round`` trees make of each row.

    Each tree names the leaf that a row ends in; the leaves' values, listed in
    the same order by the model's description, add up to the scores.
    """
    trees = [[float(x) for x in re.findall(r"Predict: (\S+)", tree)]
             for tree in re.split(r"Tree \d+ ", model.toDebugString)[1:]]
    values = np.zeros((len(trees), max(map(len, trees))))
    for i, leaves in enumerate(trees):
        values[i, : len(leaves)] = np.array(leaves) * model.treeWeights[i]

    @F.pandas_udf("array<double>")
    def running_scores(leaves: pd.Series) -> pd.Series:
        at = np.stack(leaves.to_numpy()).astype(int)
        margins = np.cumsum(values[np.arange(len(values)), at], axis=1)
        return pd.Series(list(1 / (1 + np.exp(-2 * margins))))

    leaves = model.transform(rows, {model.leafCol: "leaf"})
    return (leaves.select(F.col("settled").alias("label"), F.posexplode(running_scores(vector_to_array("leaf"))))
            .select("label", (F.col("pos") + 1).alias("round"), F.col("col").alias("score")))


def best_round(precisions: list[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) with the best value before ``patience`` rounds pass
    without a better one, and whether so many have passed."""
    best = 0
    for i, value in enumerate(precisions):
        if value > precisions[best]:
            best = i
        if i - best >= patience:
            return best + 1, True
    return best + 1, False


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The model after its first ``n`` rounds."""
    java, sc = model._java_obj, SparkContext._active_spark_context
    trees = sc._gateway.new_array(sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = sc._gateway.new_array(sc._jvm.double, n)
    for i, tree in enumerate(list(java.trees())[:n]):
        trees[i], weights[i] = tree, model.treeWeights[i]
    return GBTClassificationModel(sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java.uid(), trees, weights, model.numFeatures, model.numClasses))


def fit_gbt(train: DataFrame, valid: DataFrame, prep: Preprocessing, settings: Settings = DEFAULT
            ) -> GBTClassificationModel:
    """Boosted trees with positives weighted by negatives/positives, stopped
    early on the validation year.

    The best round is the one with the highest average precision on the
    validation rows before ``gbt_patience`` rounds bring no better one.  All
    rounds of a fit are judged in one pass; if the patience has not run out,
    the fit is repeated with twice the rounds.  With full row and feature
    sampling and a fixed row layout the fit is deterministic, so a longer one
    begins with the same trees.
    """
    _, _, n_pos, n_neg = class_weights(train)
    weight = F.when(F.col("settled") == 1, F.lit(n_neg / n_pos)).otherwise(F.lit(1.0))
    # Hundreds of short jobs follow, and each sends the whole lineage of these rows to its tasks: the checkpoint cuts it.
    checkpoint_root(train.sparkSession)
    data = (ordered(tree_inputs(train, prep).withColumn("_w", weight), settings, n_pos + n_neg)
            .select("settled", "features", "_w").checkpoint().persist(StorageLevel.MEMORY_AND_DISK))
    checked = tree_inputs(valid, prep).select("settled", "features")
    rounds = min(settings.gbt_first_rounds, settings.gbt_max_iter)
    try:
        while True:
            model = GBTClassifier(
                featuresCol="features", labelCol="settled", weightCol="_w", maxIter=rounds,
                stepSize=settings.gbt_step_size, maxDepth=settings.gbt_max_depth,
                minInstancesPerNode=settings.gbt_min_instances, maxBins=settings.gbt_max_bins,
                subsamplingRate=1.0, featureSubsetStrategy="all", seed=settings.seed).fit(data)
            counts = curves.score_counts(scores_by_round(model, checked), keys=["round"])
            found = curves.average_precision(curves.cumulative(counts, keys=["round"]), keys=["round"])
            # One row per round.
            precisions = [r["average_precision"] for r in found.orderBy("round").collect()]
            best, ended = best_round(precisions, settings.gbt_patience)
            if ended or rounds == settings.gbt_max_iter:
                return first_trees(model, best)
            rounds = min(2 * rounds, settings.gbt_max_iter)
    finally:
        data.unpersist()


def probability(model, inputs: DataFrame) -> DataFrame:
    """Add pred_prob, the positive-class probability."""
    return (model.transform(inputs)
            .withColumn("pred_prob", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


@dataclass
class SettlementModel:
    """Both fitted models, their preprocessing, the chosen threshold and
    the evaluation metrics."""

    prep: Preprocessing
    logreg: LogisticRegressionModel
    gbt: GBTClassificationModel
    threshold: float = 0.5
    metrics: dict = field(default_factory=dict)
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def score_logreg(self, df: DataFrame) -> DataFrame:
        return probability(self.logreg, linear_inputs(df, self.prep, self.features))

    def score_gbt(self, df: DataFrame) -> DataFrame:
        return probability(self.gbt, tree_inputs(df, self.prep, self.features))

    # Bundle ----------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Save models and metadata under ``path`` as one bundle."""
        self.logreg.write().overwrite().save(f"{path}/logreg")
        self.gbt.write().overwrite().save(f"{path}/gbt")
        meta = {"preprocessing": self.prep.to_dict(), "threshold": self.threshold, "metrics": self.metrics,
                "features": self.features, "raw_features": [f for f in self.features if f != "price_missing"],
                "log_features": [f for f in self.features if f.startswith("log_")]}
        write_text(spark, f"{path}/bundle.json", json.dumps(meta, sort_keys=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SettlementModel":
        meta = json.loads(read_text(spark, f"{path}/bundle.json"))
        return cls(Preprocessing.from_dict(meta["preprocessing"]), LogisticRegressionModel.load(f"{path}/logreg"),
                   GBTClassificationModel.load(f"{path}/gbt"), float(meta["threshold"]), meta["metrics"],
                   list(meta["features"]))


def _scored(preds: DataFrame) -> DataFrame:
    """The evaluation layout: key, label, score (and early reviews when
    present)."""
    extra = ["reviews_90d"] if "reviews_90d" in preds.columns else []
    return preds.select("parent_asin", F.col("settled").alias("label"), F.col("pred_prob").alias("score"), *extra)


def _with_early_reviews(df: DataFrame, launch: DataFrame) -> DataFrame:
    return df.join(launch.select("parent_asin", "reviews_90d"), "parent_asin", "left")


@dataclass
class Baseline:
    """The logistic model, its preprocessing and the labelled cohort (written
    and read back, so that the jobs over it start from finished rows)."""

    prep: Preprocessing
    logreg: LogisticRegressionModel
    cohort: DataFrame

    def split(self, name: str) -> DataFrame:
        return self.cohort.where(F.col("split") == name)

    def score(self, df: DataFrame) -> DataFrame:
        return probability(self.logreg, linear_inputs(df, self.prep))


def train_baseline(launch: DataFrame, settings: Settings = DEFAULT) -> Baseline:
    """Label, features and split (refusing a small or one-class split), and
    the logistic model alone."""
    check_splits(split_summary(settled_label(launch, settings), settings, check=False), settings)
    path = run_folder(launch.sparkSession, "cohort")
    labelled_cohort(launch, settings).write.parquet(path)
    cohort = launch.sparkSession.read.parquet(path)
    train = cohort.where(F.col("split") == "train")
    prep = Preprocessing.fit(train)
    return Baseline(prep, fit_logreg(train, prep, settings), cohort)


def train_settlement_model(launch: DataFrame, settings: Settings = DEFAULT, evaluate: bool = True,
                           baseline: Baseline | None = None) -> tuple[SettlementModel, DataFrame]:
    """Both models (the logistic one fitted unless ``baseline`` is given), the
    MCC threshold on the validation year and, with ``evaluate``, test metrics
    of both models.  Returns the model and the labelled cohort."""
    baseline = baseline or train_baseline(launch, settings)
    cohort, prep, valid = baseline.cohort, baseline.prep, baseline.split("valid")
    model = SettlementModel(prep, baseline.logreg, fit_gbt(baseline.split("train"), valid, prep, settings))
    valid_scored = _scored(_with_early_reviews(model.score_gbt(valid), launch))
    model.threshold = float(mcc_threshold(valid_scored, settings).first()["threshold"])
    if evaluate:
        evaluate_models(model, cohort, launch)
    return model, cohort


def evaluate_models(model: SettlementModel, cohort: DataFrame, launch: DataFrame) -> dict:
    """Test-year metrics of both models at the chosen threshold (confusion
    counts, precision, recall, F1, MCC, Brier, ROC-AUC, average precision),
    stored in ``model.metrics``."""
    test = _with_early_reviews(cohort.where(F.col("split") == "test"), launch)
    for name, scorer in (("logreg", model.score_logreg), ("gbt", model.score_gbt)):
        scored = _scored(scorer(test)).persist()
        m = classifier_metrics(scored, model.threshold).first().asDict()
        m["roc_auc"] = roc_auc(scored).first()["roc_auc"]
        ap = curves.average_precision(curves.cumulative(curves.score_counts(scored))).first()
        m["average_precision"] = ap["average_precision"]
        model.metrics[name] = {k: (float(v) if v is not None else None) for k, v in m.items()}
        scored.unpersist()
    model.metrics["n_trees"] = float(model.gbt.getNumTrees)
    return model.metrics


def test_predictions(model: SettlementModel, cohort: DataFrame, kind: str = "gbt") -> DataFrame:
    """parent_asin, niche, launch_year, settled, pred_prob of the test
    launches."""
    test = cohort.where(F.col("split") == "test")
    scored = model.score_gbt(test) if kind == "gbt" else model.score_logreg(test)
    return scored.select("parent_asin", "niche", "launch_year", "settled", "pred_prob")


def backtest(launch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Walk-forward test of the logistic model: one row per test year Y,
    fitted on launches up to Y - 2 with the threshold chosen on Y - 1.

    Labels, medians and scaling are learnt anew from each fold's training
    rows.  Years in which a split is too small or holds one class are left
    out; none left is an error.  The folds are independent and are fitted side
    by side, ``backtest_parallelism`` at a time.
    """
    years = sorted(r["launch_year"] for r in launch.select("launch_year").distinct().collect()
                   if r["launch_year"] is not None)

    def test_fold(year: int) -> tuple | None:
        fold = replace(settings, train_max_year=year - 2, valid_year=year - 1, test_year=year)
        try:
            fitted_fold = train_baseline(launch, fold)
        except SplitError:
            return None
        valid, test = (_scored(fitted_fold.score(fitted_fold.split(s))) for s in ("valid", "test"))
        threshold = float(mcc_threshold(valid, fold).first()["threshold"])
        ap = average_precision(test).first()
        row = (year, fitted_fold.split("train").count(), ap["n"], ap["base_rate"], ap["average_precision"],
               roc_auc(test).first()["roc_auc"], threshold, classifier_metrics(test, threshold).first()["mcc"])
        return row

    with ThreadPoolExecutor(settings.backtest_parallelism) as pool:
        rows = [row for row in pool.map(test_fold, years) if row]
    if not rows:
        raise ValueError("no test year has three usable splits")
    return launch.sparkSession.createDataFrame(
        rows, "test_year int, n_train bigint, n_test bigint, base_rate double, average_precision double, "
              "roc_auc double, threshold double, mcc double")


def leakage_audit(launch: DataFrame, settings: Settings = DEFAULT, rating_gate: float = 3.5) -> DataFrame:
    """How much the logistic model would gain from labels that leak.

    'future_threshold' learns the niche thresholds from all years,
    'rating_gate' also asks for a good rating after twelve months, 'both' does
    both.  Per label: niches with another threshold and test launches with
    another label than 'clean', share settled, and quality of a model fitted on
    it.  Features, and so their preprocessing, are the same for all.  A label
    with one class only is an error.
    """
    clean = settled_label(launch, settings)
    future = settled_label(launch, replace(settings, train_max_year=9999))
    good = F.coalesce(F.col("avg_rating_12m") >= rating_gate, F.lit(False)).cast("int")
    labels = (clean.select("parent_asin", "niche", F.col("settled").alias("clean"), F.col("settle_thr").alias("thr"))
              .join(future.select("parent_asin", F.col("settled").alias("future_threshold"), F.col("settle_thr").alias("future_thr")), "parent_asin")
              .join(launch.select("parent_asin", good.alias("good")), "parent_asin")
              .select("*", (F.col("clean") * F.col("good")).alias("rating_gate"), (F.col("future_threshold") * F.col("good")).alias("both")))
    cohort = (cohort_features(launch).join(labels, "parent_asin").withColumn("split", split_name(F.col("launch_year"), settings))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train, test = cohort.where(F.col("split") == "train"), cohort.where(F.col("split") == "test")
        prep = Preprocessing.fit(train)
        moved = cohort.where(F.col("thr") != F.col("future_thr")).select("niche").distinct().count()

        def audited(label: str) -> tuple:
            named = lambda rows: rows.withColumn("settled", F.col(label))
            for part in (train, test):
                low, high = part.agg(F.min(label), F.max(label)).first()
                if low == high:
                    raise SplitError(f"label {label!r} has one class only in a split")
            scored = _scored(probability(fit_logreg(named(train), prep, settings), linear_inputs(named(test), prep)))
            ap = average_precision(scored).first()
            return (label, moved if label in ("future_threshold", "both") else 0, test.where(F.col(label) != F.col("clean")).count(),
                    ap["base_rate"], ap["average_precision"], roc_auc(scored).first()["roc_auc"])

        with ThreadPoolExecutor() as pool:
            rows = list(pool.map(audited, ("clean", "future_threshold", "rating_gate", "both")))
    finally:
        cohort.unpersist()
    return launch.sparkSession.createDataFrame(
        rows, "label string, n_niches_changed bigint, n_changed bigint, base_rate double, average_precision double, roc_auc double")


def linear_attribution(model: SettlementModel | Baseline, cohort: DataFrame) -> DataFrame:
    """Per feature: mean |coefficient × standardised input| over test rows
    (the training mean of a standardised input is 0) and the sign of the
    correlation between the feature value and its contribution."""
    coefs = list(model.logreg.coefficients.toArray())
    test = cohort.where(F.col("split") == "test")
    contrib = test.select(*[(F.lit(c) * model.prep.standardised(f)).alias(f"c_{f}") for c, f in zip(coefs, FEATURES)],
                          *[model.prep.imputed(f).alias(f"v_{f}") for f in FEATURES])
    row = contrib.agg(*[F.avg(F.abs(f"c_{f}")).alias(f"a_{f}") for f in FEATURES],
                      *[F.corr(f"v_{f}", f"c_{f}").alias(f"r_{f}") for f in FEATURES]).first()
    rows = []
    for f in FEATURES:
        r = row[f"r_{f}"]
        direction = 0 if r is None or r != r else (1 if r > 0 else (-1 if r < 0 else 0))
        rows.append((f, float(row[f"a_{f}"]) if row[f"a_{f}"] is not None else None, direction))
    return cohort.sparkSession.createDataFrame(rows, "feature string, mean_abs_contribution double, direction int")


def permuted_copies(test: DataFrame, features: list[str], repeats: int, seed: int, block_rows: int,
                    key: str = "parent_asin") -> DataFrame:
    """One copy of the test rows per (feature, repeat) in which that
    feature's values are randomly permuted across rows, other columns fixed.

    Rows are dealt into random blocks of about ``block_rows`` rows (a hash of
    the key, the feature and the repeat); inside a block, the values sorted
    by one hash are handed to the rows sorted by another.  Each window holds
    one block, so no task sees the whole table.
    """
    n = test.count()
    blocks = max(1, n // max(block_rows, 1))
    grid = F.array(*[F.struct(F.lit(f).alias("perm_feature"), F.lit(r).alias("rep"))
                     for f in features for r in range(repeats)])
    copies = test.select("*", F.explode(grid).alias("_g")).select("*", "_g.perm_feature", "_g.rep").drop("_g")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key), "perm_feature", "rep"), F.lit(blocks))
    copies = copies.withColumn("_block", block)
    giver_order = F.xxhash64(F.lit(seed + 1), F.col(key), "perm_feature", "rep")
    taker_order = F.xxhash64(F.lit(seed + 2), F.col(key), "perm_feature", "rep")
    part = ["perm_feature", "rep", "_block"]
    value = F.coalesce(*[F.when(F.col("perm_feature") == f, F.col(f).cast("double")) for f in features])
    givers = copies.select(*part, value.alias("_value"),
                           F.row_number().over(Window.partitionBy(*part).orderBy(giver_order, key)).alias("_i"))
    takers = copies.withColumn("_i", F.row_number().over(Window.partitionBy(*part).orderBy(taker_order, key)))
    joined = takers.join(givers, [*part, "_i"])
    return joined.select(*[c for c in test.columns if c not in features], "perm_feature", "rep",
                         *[F.when(F.col("perm_feature") == f, F.col("_value")).otherwise(F.col(f).cast("double"))
                           .alias(f) for f in features])


def permutation_importance(model: SettlementModel, cohort: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per feature: base test ROC-AUC of the boosted model and the mean drop
    over ``permutation_repeats`` shuffles of that feature.  All shuffled
    copies are scored in one pass and their AUCs come from the keyed curve
    kernel."""
    test = cohort.where(F.col("split") == "test")
    base = roc_auc(_scored(model.score_gbt(test))).first()["roc_auc"]
    copies = permuted_copies(test, FEATURES, settings.permutation_repeats, settings.seed,
                             settings.permutation_block_rows)
    scored = model.score_gbt(copies).select("perm_feature", "rep", F.col("settled").alias("label"),
                                            F.col("pred_prob").alias("score"))
    keys = ["perm_feature", "rep"]
    aucs = curves.roc_auc(curves.cumulative(curves.score_counts(scored, keys=keys), keys=keys), keys=keys)
    return (aucs.groupBy(F.col("perm_feature").alias("feature"))
            .agg(F.avg(F.lit(base) - F.col("roc_auc")).alias("auc_drop"))
            .select("feature", F.lit(base).cast("double").alias("base_auc"), "auc_drop"))


def whatif_grid(model: SettlementModel, launch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Predicted probability for early reviews 0..``whatif_max_reviews``,
    other inputs at their medians over test-year launches, price present."""
    feats = cohort_features(launch).where(F.col("launch_year") == settings.test_year)
    others = [f for f in FEATURES if f not in ("log_reviews_90d", "price_missing")]
    medians = {f: m[0] for f, m in exact_quantiles(feats, {f: [0.5] for f in others}).items()}
    grid = (launch.sparkSession.range(0, settings.whatif_max_reviews + 1)
            .select(F.col("id").cast("int").alias("reviews_90d"),
                    *[F.lit(medians[f]).cast("double").alias(f) for f in others])
            .withColumn("log_reviews_90d", F.log1p(F.col("reviews_90d").cast("double")))
            .withColumn("price_missing", F.lit(0)))
    scored = model.score_gbt(grid).select("reviews_90d", "pred_prob",
                                          (F.col("pred_prob") >= F.lit(model.threshold)).alias("above"))
    # The grid has whatif_max_reviews + 1 rows: a whole-table window is bounded.
    first = F.min(F.when(F.col("above"), F.col("reviews_90d"))).over(Window.partitionBy())
    return scored.select("reviews_90d", "pred_prob", "above", first.alias("first_crossing"))


# Jobs, each of (spark, data_dir) ----------------------------------------------

#: Name of the saved model among the written results.
BUNDLE = "settlement_bundle"

_BASELINES: dict[tuple, Baseline] = {}
_FITTED: dict[tuple, tuple[SettlementModel, DataFrame]] = {}


def baseline(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> Baseline:
    """The session's logistic model over ``data_dir``, fitted once."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings)
    if key not in _BASELINES:
        _BASELINES[key] = train_baseline(shared_warehouse(spark, data_dir, settings).launch, settings)
    return _BASELINES[key]


def fitted(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> tuple[SettlementModel, DataFrame]:
    """The session's settlement model over ``data_dir``, fitted once."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings)
    if key not in _FITTED:
        _FITTED[key] = train_settlement_model(shared_warehouse(spark, data_dir, settings).launch, settings,
                                              evaluate=False, baseline=baseline(spark, data_dir, settings))
    return _FITTED[key]


def logreg_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = baseline(spark, data_dir)
    return base.score(base.split("test")).select("parent_asin", "launch_year", "settled", "pred_prob")


def gbt_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    model, cohort = fitted(spark, data_dir)
    return test_predictions(model, cohort, "gbt").select("parent_asin", "launch_year", "settled", "pred_prob")


def run_settlement_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole job: fit, choose the threshold, evaluate, attribute, write
    the prediction table and save the bundle for ``score_new_launches``; returns
    the predictions as written."""
    model, cohort = fitted(spark, data_dir, settings)
    if "gbt" not in model.metrics:
        evaluate_models(model, cohort, shared_warehouse(spark, data_dir, settings).launch)
    store = Store.of(spark, data_dir)
    model.metrics["linear_attribution"] = {r["feature"]: r["mean_abs_contribution"]
                                           for r in linear_attribution(model, cohort).collect()}
    predictions = store.write("settlement_predictions", test_predictions(model, cohort))
    bundle = store.new_version(BUNDLE)
    model.save(spark, bundle)
    store.complete(bundle)
    return predictions


def score_launches(model: SettlementModel, launch: DataFrame) -> DataFrame:
    """Rate launches with a fitted model, whatever is known of their outcome."""
    rated = model.score_gbt(cohort_features(launch)).select("parent_asin", "pred_prob")
    threshold = F.lit(model.threshold)
    return launch.join(rated, "parent_asin").select(
        "parent_asin", "niche", "first_review_date", "reviews_90d", "avg_rating_90d", "pred_prob",
        threshold.alias("threshold"), (F.col("pred_prob") >= threshold).alias("on_course"))


def score_new_launches(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Which young launches are on course to settle, by the settlement model
    that ``run_settlement_model`` saved last.  Nothing is fitted; without a saved
    model this is an error.  Writes the score table and returns it."""
    store = Store.of(spark, data_dir)
    bundle = store.latest(BUNDLE)
    if bundle is None:
        raise FileNotFoundError(f"no settlement model has been saved for {data_dir}")
    wh = shared_warehouse(spark, data_dir, settings)
    young = mart_launch(wh.dim, wh.daily, settings, young_launches(wh.dim, wh.daily, settings))
    return store.write("launch_scores", score_launches(SettlementModel.load(spark, bundle), young))


def linear_attribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = baseline(spark, data_dir)
    return linear_attribution(base, base.cohort)


def settlement_backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(shared_warehouse(spark, data_dir).launch)


def run_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit, and beside it how far the early rating tells the later one."""
    launch = shared_warehouse(spark, data_dir).launch
    Store.of(spark, data_dir).write("rating_correlation", launch.agg(F.corr("avg_rating_12m", "avg_rating_90d").alias("rating_corr")))
    return leakage_audit(launch)


def model_reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual settlement of the test launches, by score
    tenth and by early-review tier."""
    model, cohort = fitted(spark, data_dir)
    launch = shared_warehouse(spark, data_dir).launch
    return reliability(_scored(_with_early_reviews(test_predictions(model, cohort), launch)))


def permutation_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    model, cohort = fitted(spark, data_dir)
    return permutation_importance(model, cohort)


def model_roundtrip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle, load it in a new session and score the test
    launches with both; stored threshold checked on load."""
    model, cohort = fitted(spark, data_dir)
    path = f"{run_folder(spark, 'model_roundtrip')}/bundle"
    model.save(spark, path)
    other = spark.newSession()
    loaded = SettlementModel.load(other, path)
    if loaded.threshold != model.threshold:
        raise ValueError("stored threshold differs after reload")
    test = cohort.where(F.col("split") == "test")
    saved = model.score_gbt(test).select("parent_asin", F.col("pred_prob").alias("pred_prob_saved"))
    again = loaded.score_gbt(test).select("parent_asin", F.col("pred_prob").alias("pred_prob_loaded"))
    return saved.join(again, "parent_asin")


def whatif_grid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fitted(spark, data_dir)
    return whatif_grid(model, shared_warehouse(spark, data_dir).launch)
