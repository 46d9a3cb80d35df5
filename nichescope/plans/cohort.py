"""Settlement label, point-in-time features and the time split of the
launch cohort.

A launch is settled when its later-window reviews (day 90 to 365) reach the
niche's 75th percentile learnt on training years only, with a floor, so the
label never looks at validation or test years and never overlaps the early
window the features use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings


def settled_label(launch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """parent_asin, niche, launch_year, later_reviews, settle_thr, settled.

    The niche threshold is an exact percentile with linear interpolation; it
    is computed from a value-frequency map per niche, so its memory follows
    the distinct later-review counts of a niche, not its launches."""
    later = (F.col("reviews_12m") - F.col("reviews_90d")).cast("bigint")
    rows = launch.select("parent_asin", "niche", "launch_year", later.alias("later_reviews"))
    thresholds = (rows.where((F.col("launch_year") <= settings.train_max_year) & F.col("later_reviews").isNotNull())
                  .groupBy("niche")
                  .agg(F.percentile(F.col("later_reviews"), settings.settle_quantile).alias("_thr")))
    settle_thr = F.greatest(F.coalesce(F.col("_thr"), F.lit(0.0)), F.lit(float(settings.settle_floor)))
    return (rows.join(thresholds, "niche", "left")
            .withColumn("settle_thr", settle_thr)
            .withColumn("settled", F.coalesce((F.col("later_reviews") >= F.col("settle_thr")).cast("int"), F.lit(0)))
            .select("parent_asin", "niche", "launch_year", "later_reviews", "settle_thr", "settled"))


def _log1p_clipped(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))


FEATURE_COLUMNS = ["price", "price_missing", "log_reviews_90d", "avg_rating_90d", "low_share_90d",
                   "log_niche_products_before", "log_niche_reviews_before", "niche_avg_rating_before"]


def cohort_features(launch: DataFrame) -> DataFrame:
    """Model inputs per launch; NULL inputs stay NULL (no imputation)."""
    return launch.select(
        "parent_asin", "launch_year", "price",
        F.col("price").isNull().cast("int").alias("price_missing"),
        _log1p_clipped("reviews_90d").alias("log_reviews_90d"),
        "avg_rating_90d", "low_share_90d",
        _log1p_clipped("niche_products_before").alias("log_niche_products_before"),
        _log1p_clipped("niche_reviews_before").alias("log_niche_reviews_before"),
        "niche_avg_rating_before")


def split_name(year: Column, settings: Settings = DEFAULT) -> Column:
    """'train' up to ``train_max_year``, 'valid' and 'test' for the next two
    chosen years, NULL otherwise.  Never random."""
    return (F.when(year <= settings.train_max_year, "train")
            .when(year == settings.valid_year, "valid")
            .when(year == settings.test_year, "test"))


def split_summary(labels: DataFrame, settings: Settings = DEFAULT, check: bool = True) -> DataFrame:
    """Rows and positive rate per split; with ``check``, a split with fewer
    than ``min_split_rows`` rows or a single class is an error."""
    summary = (labels.withColumn("split", split_name(F.col("launch_year"), settings))
               .where(F.col("split").isNotNull())
               .groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(F.col("settled").cast("double")).alias("positive_rate")))
    if check:
        check_splits(summary, settings)
    return summary


class SplitError(ValueError):
    """A split is missing, too small or holds one class only."""


def check_splits(summary: DataFrame, settings: Settings = DEFAULT) -> None:
    """Raise when a split is missing, too small or holds one class only.
    ``summary`` has one row per split, so collecting it is bounded."""
    rows = {r["split"]: r for r in summary.collect()}
    for name in ("train", "valid", "test"):
        r = rows.get(name)
        if r is None or r["n"] < settings.min_split_rows:
            raise SplitError(f"split {name!r} has fewer than {settings.min_split_rows} rows")
        if r["positive_rate"] in (0.0, 1.0):
            raise SplitError(f"split {name!r} holds a single class")


def leakage_correlations(launch: DataFrame) -> DataFrame:
    """corr(early reviews, later reviews) and corr(early, twelve-month)
    reviews over launches with both counts; NULL when undefined."""
    rows = launch.where(F.col("reviews_12m").isNotNull() & F.col("reviews_90d").isNotNull())
    early = F.col("reviews_90d").cast("double")
    later = (F.col("reviews_12m") - F.col("reviews_90d")).cast("double")
    out = rows.agg(F.corr(early, later).alias("corr_later"),
                   F.corr(early, F.col("reviews_12m").cast("double")).alias("corr_12m"),
                   F.count(F.lit(1)).alias("n"))
    return out.select(*[F.when((F.col("n") >= 2) & ~F.isnan(F.col(c)), F.col(c)).alias(c)
                        for c in ("corr_later", "corr_12m")], "n")


def label_sensitivity(launch: DataFrame, daily: DataFrame, settings: Settings = DEFAULT,
                      early_days: tuple[int, ...] = (30, 90), percentiles: tuple[int, ...] = (50, 75, 90),
                      floors: tuple[int, ...] = (3, 10)) -> DataFrame:
    """How base rate and early signal depend on the settings of the label.

    For every mix of early window, niche percentile and floor, and every split:
    launches, share settled, and correlation of early reviews with settling
    (NULL if either is constant).  The reviews are read once, for the counts of
    each launch by window; the percentiles come from counts of values per niche.
    """
    age = F.datediff("review_date", "first_review_date")
    counts = (daily.join(launch.select("parent_asin", "first_review_date"), "parent_asin").groupBy("parent_asin")
              .agg(*[F.sum(F.when(age < d, F.col("n")).otherwise(0)).alias(f"n{d}") for d in (*early_days, settings.outcome_days)]))
    windows = F.array(*[F.struct(F.lit(d).alias("early_days"), F.col(f"n{d}").alias("early"),
                                 (F.col(f"n{settings.outcome_days}") - F.col(f"n{d}")).alias("later")) for d in early_days])
    rows = launch.select("parent_asin", "niche", "launch_year").join(counts, "parent_asin").select("niche", "launch_year", F.inline(windows))
    levels = F.percentile("later", [p / 100 for p in percentiles], F.col("count"))
    learnt = (rows.where(F.col("launch_year") <= settings.train_max_year).groupBy("niche", "early_days", "later").count()
              .groupBy("niche", "early_days").agg(levels.alias("levels")))
    mixes = F.array(*[F.struct(F.lit(p).alias("niche_percentile"), F.lit(f).alias("floor_reviews"),
                               F.greatest(F.coalesce(F.get("levels", F.lit(i)), F.lit(0.0)), F.lit(float(f))).alias("threshold"))
                      for i, p in enumerate(percentiles) for f in floors])
    keys = ["early_days", "niche_percentile", "floor_reviews", "split"]
    settled = (F.col("later") >= F.col("threshold")).cast("double")
    out = (rows.join(learnt, ["niche", "early_days"], "left").withColumn("split", split_name(F.col("launch_year"), settings))
           .where(F.col("split").isNotNull()).select("*", F.inline(mixes)).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(settled).alias("positive_rate"), F.corr("early", settled).alias("early_corr"),
                ((F.min("early") < F.max("early")) & (F.min(settled) < F.max(settled))).alias("varies")))
    return out.select(*keys, "n", "positive_rate", F.when(F.col("varies"), F.col("early_corr")).alias("early_corr"))


def stand_in_scores(launch: DataFrame, labels: DataFrame, year: int) -> DataFrame:
    """A deterministic scored set for the evaluation operators: the launches
    of ``year`` with label = settled and score = round(r / (r + 5), 4) of
    their early reviews r, so equal early counts tie."""
    r = F.col("reviews_90d").cast("double")
    return (labels.where(F.col("launch_year") == year).select("parent_asin", F.col("settled").alias("label"))
            .join(launch.select("parent_asin", "reviews_90d"), "parent_asin")
            .select("parent_asin", "reviews_90d", "label", F.round(r / (r + 5), 4).alias("score")))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def settled_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_label(shared_warehouse(spark, data_dir).launch)


def cohort_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_features(shared_warehouse(spark, data_dir).launch)


def split_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_summary(settled_label(shared_warehouse(spark, data_dir).launch))


def leakage_corr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage_correlations(shared_warehouse(spark, data_dir).launch)


def label_sensitivity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, data_dir)
    return label_sensitivity(wh.launch, wh.daily)
