"""Marts: product dimension, review fact, niche-by-month panel, launch cohort.

The cleaned slim reviews are the largest input.  They are reduced once to a
product-day table (reviews, rating sum, low and verified counts per product
and date) before any join: a product holding a tenth of all reviews becomes
a few thousand rows, so no join or window downstream sees the hot product as
a whole.  Product activity, the niche panel, the cohort windows and the niche
history before each launch are all computed from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from nichescope.operators.asof import asof_join
from nichescope.settings import DEFAULT, Settings


def product_day(stg_slim: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (parent_asin, review_date): n, rating_sum, n_low, n_verified."""
    return stg_slim.groupBy("parent_asin", "review_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count(F.when(F.col("rating") <= settings.low_rating_max, 1)).alias("n_low"),
        F.count(F.when(F.col("verified_purchase"), 1)).alias("n_verified"),
    )


def product_activity(daily: DataFrame) -> DataFrame:
    """First and last review date and review count per product."""
    return daily.groupBy("parent_asin").agg(
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
        F.sum("n").alias("n_reviews_in_period"),
    )


def assign_niche(stg_meta: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``niche``: the leaf when at least ``min_niche_products`` products
    share it exactly, else the catch-all niche.  Leaf sizes are aggregated
    first and joined back; adaptive execution turns the join into a broadcast
    join when the measured leaf table is small, and splits skewed partitions
    otherwise."""
    sizes = (stg_meta.where(F.col("category_leaf").isNotNull())
             .groupBy("category_leaf").agg(F.count(F.lit(1)).alias("_leaf_size")))
    kept = sizes.where(F.col("_leaf_size") >= settings.min_niche_products).select(
        "category_leaf", F.col("category_leaf").alias("_niche"))
    return (stg_meta.join(kept, "category_leaf", "left")
            .withColumn("niche", F.coalesce(F.col("_niche"), F.lit(settings.other_niche)))
            .drop("_niche"))


def niches_of(stg_meta: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """parent_asin and niche of the products outside the catch-all niche."""
    return assign_niche(stg_meta, settings).where(F.col("niche") != settings.other_niche).select("parent_asin", "niche")


DIM_COLUMNS = ["parent_asin", "title", "main_category", "category_leaf", "niche", "price", "average_rating",
               "rating_number", "store", "first_review_date", "last_review_date", "n_reviews_in_period",
               "in_target_niche", "is_hexagon"]


def dim_product(stg_meta: DataFrame, daily: DataFrame, universe: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Product dimension: consolidated product, niche, activity and
    target-universe flags (``is_hexagon`` false when not a target)."""
    flags = universe.select("parent_asin", F.lit(True).alias("_target"), F.col("is_hexagon").alias("_hex"))
    return (
        assign_niche(stg_meta, settings)
        .join(product_activity(daily), "parent_asin", "left")
        .join(flags, "parent_asin", "left")
        .withColumn("in_target_niche", F.coalesce(F.col("_target"), F.lit(False)))
        .withColumn("is_hexagon", F.coalesce(F.col("_hex"), F.lit(False)))
        .select(*DIM_COLUMNS)
    )


def fct_review(stg_full: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned full-text reviews of target products with niche, price and
    sub-type flag.  The target side is small and is hashed, so that no task
    sorts the texts."""
    targets = dim.where(F.col("in_target_niche")).select("parent_asin", "niche", "price", "is_hexagon").hint("shuffle_hash")
    return stg_full.join(targets, "parent_asin", "inner").select(
        "parent_asin", "asin", "review_date", "rating", "verified_purchase", "review_title", "text",
        "helpful_vote", "user_id", "niche", "price", "is_hexagon")


def _niche_of(dim: DataFrame, settings: Settings) -> DataFrame:
    return dim.where(F.col("niche") != settings.other_niche).select("parent_asin", "niche")


def product_months(daily: DataFrame) -> DataFrame:
    """The product-day table summed by month, with the first day in it."""
    return (daily.groupBy("parent_asin", F.trunc("review_date", "month").alias("review_month"))
            .agg(*[F.sum(c).alias(c) for c in ("n", "rating_sum", "n_low", "n_verified")], F.min("review_date").alias("first_day")))


def new_products(products: DataFrame) -> DataFrame:
    """Per niche and month, the products whose first review falls in it."""
    return (products.where(F.col("first_review_date").isNotNull())
            .groupBy("niche", F.trunc("first_review_date", "month").alias("review_month")).agg(F.count(F.lit(1)).alias("n_new_products")))


def panel_rows(products: DataFrame, entrants: DataFrame) -> DataFrame:
    """Panel rows from the monthly totals of the products of each niche.

    Only the five largest products of a niche-month are ranked: Spark drops the
    others before it shuffles the rows for the ranking.
    """
    keys = ["niche", "review_month"]
    by_size = Window.partitionBy(*keys).orderBy(F.col("n").desc())
    largest = (products.select(*keys, "n").withColumn("_rank", F.row_number().over(by_size)).where(F.col("_rank") <= 5)
               .groupBy(*keys).agg(F.sum("n").alias("_top5")))
    totals = products.groupBy(*keys).agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_active_products"),
        *[F.sum(c).alias(f"_{c}") for c in ("rating_sum", "n_low", "n_verified")])
    n = F.col("n_reviews").cast("double")
    return (totals.join(largest, keys).join(entrants, keys, "left")
            .select(*keys, "n_reviews", "n_active_products", (F.col("_rating_sum") / n).alias("avg_rating"),
                    (F.col("_n_low") / n).alias("low_rating_share"), (F.col("_n_verified") / n).alias("verified_share"),
                    F.coalesce("n_new_products", F.lit(0)).cast("bigint").alias("n_new_products"),
                    (F.col("_top5") / n).alias("top5_review_share")))


def niche_monthly(daily: DataFrame, dim: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Niche-by-month panel: reviews, active products, mean rating, low and
    verified shares, new products and top-5 product concentration.  Reviews are
    first reduced to one row for each product and month."""
    return panel_rows(product_months(daily).join(_niche_of(dim, settings), "parent_asin"),
                      new_products(dim.where(F.col("niche") != settings.other_niche)))


def launches(dim: DataFrame, daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Observable launches: a first review, a real niche, and at least
    ``observable_days`` of data after the launch.  The latest review date is
    a scalar subquery, evaluated once."""
    last_day = daily.select(F.max("review_date")).scalar()
    return dim.where(
        F.col("first_review_date").isNotNull()
        & (F.col("niche") != settings.other_niche)
        & (F.col("first_review_date") <= F.date_sub(last_day, settings.observable_days))
    ).select("parent_asin", "niche", "price", "first_review_date")


MART_LAUNCH_COLUMNS = ["parent_asin", "niche", "price", "first_review_date", "launch_year", "reviews_90d",
                       "avg_rating_90d", "low_share_90d", "niche_products_before", "niche_reviews_before",
                       "niche_avg_rating_before", "reviews_12m", "avg_rating_12m"]


def young_launches(dim: DataFrame, daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Launches whose early window is over, but not yet their outcome window."""
    last_day = daily.select(F.max("review_date")).scalar()
    return dim.where(
        (F.col("niche") != settings.other_niche)
        & (F.col("first_review_date") > F.date_sub(last_day, settings.outcome_days))
        & (F.col("first_review_date") <= F.date_sub(last_day, settings.early_days))
    ).select("parent_asin", "niche", "price", "first_review_date")


def mart_launch(dim: DataFrame, daily: DataFrame, settings: Settings = DEFAULT,
                cohort: DataFrame | None = None) -> DataFrame:
    """Point-in-time launch cohort: the observable launches, or those of
    ``cohort``.

    Early (first ``early_days``) and outcome (first ``outcome_days``) windows
    come from one join of launches to the product-day table with conditional
    sums.  Niche state strictly before the launch date comes from two as-of
    joins on cumulative niche-day tables, so same-day history never counts
    and a launch without earlier history gets NULL.
    """
    cohort = launches(dim, daily, settings) if cohort is None else cohort
    first = F.col("first_review_date")
    early = F.col("review_date") < F.date_add(first, settings.early_days)
    outcome = F.col("review_date") < F.date_add(first, settings.outcome_days)
    windows = (
        daily.join(cohort.select("parent_asin", "first_review_date"), "parent_asin")
        .groupBy("parent_asin")
        .agg(F.sum(F.when(early, F.col("n"))).alias("reviews_90d"),
             F.sum(F.when(early, F.col("rating_sum"))).alias("_r90"),
             F.sum(F.when(early, F.col("n_low"))).alias("_l90"),
             F.sum(F.when(outcome, F.col("n"))).alias("reviews_12m"),
             F.sum(F.when(outcome, F.col("rating_sum"))).alias("_r12"))
        .select("parent_asin", "reviews_90d",
                (F.col("_r90") / F.col("reviews_90d")).alias("avg_rating_90d"),
                (F.col("_l90") / F.col("reviews_90d")).alias("low_share_90d"),
                "reviews_12m",
                (F.col("_r12") / F.col("reviews_12m")).alias("avg_rating_12m"))
    )
    by_day = Window.partitionBy("niche").orderBy("day")
    review_history = (
        daily.join(_niche_of(dim, settings), "parent_asin")
        .groupBy("niche", F.col("review_date").alias("day"))
        .agg(F.sum("n").alias("_n"), F.sum("rating_sum").alias("_s"))
        .select("niche", "day",
                F.sum("_n").over(by_day).alias("niche_reviews_before"),
                F.sum("_s").over(by_day).alias("_rating_sum_before"))
    )
    product_history = (
        dim.where(F.col("first_review_date").isNotNull() & (F.col("niche") != settings.other_niche))
        .groupBy("niche", F.col("first_review_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_p"))
        .select("niche", "day", F.sum("_p").over(by_day).alias("niche_products_before"))
    )
    state = asof_join(cohort.select("parent_asin", "niche", "first_review_date"), review_history,
                      by=["niche"], probe_time="first_review_date", history_time="day",
                      values=["niche_reviews_before", "_rating_sum_before"])
    state = asof_join(state, product_history, by=["niche"], probe_time="first_review_date",
                      history_time="day", values=["niche_products_before"])
    state = state.select(
        "parent_asin", "niche_products_before", "niche_reviews_before",
        (F.col("_rating_sum_before") / F.col("niche_reviews_before")).alias("niche_avg_rating_before"))
    return (cohort.withColumn("launch_year", F.year("first_review_date"))
            .join(windows, "parent_asin", "left")
            .join(state, "parent_asin", "left")
            .select(*MART_LAUNCH_COLUMNS))
