"""Data-quality profile of the slim review output and exploratory rollups.

Every profile is a single aggregation pass (NULL shares of all columns at
once, not one scan per column); the rollups reuse the product-day table of
the warehouse so distinct-product counts are two-step aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from nichescope.functions.columns import strip_markup
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings


def null_shares(slim: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` columns with the largest share of NULLs, name ascending on
    ties, with the row count."""
    cols = slim.columns
    shares = slim.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_share")) for c in cols])
    long = shares.select("n_rows", F.inline(pairs))
    w = Window.partitionBy().orderBy(F.col("null_share").desc(), F.col("column_name"))
    return (long.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
            .select("position", "column_name", "null_share", "n_rows"))


def date_range(slim: DataFrame) -> DataFrame:
    """Row count, first and last date, distinct products."""
    day = F.to_date("date")
    return slim.agg(F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("min_date"), F.max(day).alias("max_date"),
                    F.count_distinct("parent_asin").alias("n_products"))


def rating_distribution(slim: DataFrame) -> DataFrame:
    """Rows per rating value (NULL included) and their share of all rows.
    The result has one row per distinct rating, so the share is a
    whole-table window over a handful of rows."""
    counts = slim.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("rating", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def duplicate_rate(slim: DataFrame) -> DataFrame:
    """Rows, distinct full rows (NULLs equal) and 1 - distinct/rows."""
    per_row = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"), "n_distinct",
        F.when(F.col("n_rows") > 0, 1 - F.col("n_distinct") / F.col("n_rows")).alias("dup_rate"))


def reviews_by_year(daily: DataFrame) -> DataFrame:
    """Cleaned reviews and distinct products per calendar year."""
    per_product = daily.groupBy(F.year("review_date").alias("review_year"), "parent_asin").agg(
        F.sum("n").alias("n"))
    return per_product.groupBy("review_year").agg(F.sum("n").alias("n_reviews"),
                                                  F.count(F.lit(1)).alias("n_products"))


def reviews_by_month(daily: DataFrame) -> DataFrame:
    """Cleaned reviews per month."""
    return daily.groupBy(F.trunc("review_date", "month").alias("review_month")).agg(F.sum("n").alias("n_reviews"))


def cohort_by_year(launch: DataFrame) -> DataFrame:
    """Launches and mean early reviews per launch year."""
    return launch.groupBy("launch_year").agg(F.count(F.lit(1)).alias("n_launches"),
                                             F.avg("reviews_90d").alias("mean_reviews_90d"))


def early_review_histogram(launch: DataFrame, width: float = 0.25) -> DataFrame:
    """Histogram of ln(1 + reviews_90d) in bins of ``width``."""
    x = F.log1p(F.col("reviews_90d").cast("double"))
    return (launch.where(F.col("reviews_90d").isNotNull())
            .groupBy(F.floor(x / width).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
            .select("bin", (F.col("bin") * width).alias("bin_start"), "n"))


def focus_reviews(fct: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Text reviews of the focus niche of any rating, markup stripped."""
    return (fct.where((F.col("niche") == settings.focus_niche) & F.col("text").isNotNull()
                      & (F.length("text") >= settings.min_text_chars))
            .select("parent_asin", "user_id", "text", "rating", "review_date",
                    F.year("review_date").alias("review_year"), "helpful_vote", "review_title",
                    strip_markup("text").alias("clean_text")))


def focus_low_top(fct: DataFrame, settings: Settings = DEFAULT, top: int = 4) -> DataFrame:
    """The ``top`` most helpful low-rated focus reviews with the focus niche's
    low-review count on every row."""
    low = focus_reviews(fct, settings).where(F.col("rating") <= settings.low_rating_max)
    order = [F.col("helpful_vote").desc_nulls_last(), F.col("parent_asin"), F.col("user_id")]
    n_low = low.select(F.count(F.lit(1))).scalar()
    # Distributed top-k (per-partition top rows, then a merge); the numbering
    # window only sees the ``top`` rows that survive.
    best = low.orderBy(*order).limit(top)
    return (best.select("parent_asin", "helpful_vote", "rating", "review_date", n_low.alias("n_low"),
                        F.row_number().over(Window.partitionBy().orderBy(*order)).alias("position"),
                        "user_id")
            .select("position", "parent_asin", "helpful_vote", "rating", "review_date", "n_low"))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def quality_nulls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_shares(shared_warehouse(spark, data_dir).slim)


def quality_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_range(shared_warehouse(spark, data_dir).slim)


def quality_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution(shared_warehouse(spark, data_dir).slim)


def quality_dups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rate(shared_warehouse(spark, data_dir).slim)


def eda_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_by_year(shared_warehouse(spark, data_dir).daily)


def eda_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_by_month(shared_warehouse(spark, data_dir).daily)


def eda_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_by_year(shared_warehouse(spark, data_dir).launch)


def eda_hist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return early_review_histogram(shared_warehouse(spark, data_dir).launch)


def eda_focus_low_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return focus_low_top(shared_warehouse(spark, data_dir).fct)
