"""Staging: consolidate products, clean and deduplicate reviews.

* ``stage_meta``: one row per product; descriptive fields from its most-rated
  listing, numbers as the maximum over its listings.
* ``stage_reviews_slim``: valid reviews, typed dates, exact repeats collapsed
  while distinct reviewer identities survive.
* ``stage_reviews_full``: the latest review per (product, reviewer, text).

All three are aggregations: a hot product or a prolific reviewer never has to
fit in one task.  The products are reduced within each input split before they
are shuffled; the reviews are not, as few of them repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from nichescope.functions.columns import category_leaf
from nichescope.sources.tables import deal_out


def optional_column(df: DataFrame, name: str, dtype: str):
    """``name`` cast to ``dtype`` if ``df`` has it, else a typed NULL."""
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def stage_meta(products: DataFrame) -> DataFrame:
    """Consolidated product table keyed by parent_asin.

    title, main_category, categories and store come together from one row:
    largest rating_number (NULL as 0), then title, store, main_category,
    categories ascending with NULLs last.  price, average_rating and
    rating_number are maxima, NULLs ignored.
    """
    order_key = F.struct(
        (-F.coalesce(F.col("rating_number"), F.lit(0))).alias("k0"),
        F.col("title").isNull().alias("k1"), F.col("title").alias("k2"),
        F.col("store").isNull().alias("k3"), F.col("store").alias("k4"),
        F.col("main_category").isNull().alias("k5"), F.col("main_category").alias("k6"),
        F.col("categories").isNull().alias("k7"), F.col("categories").alias("k8"),
    )
    desc = F.struct("title", "main_category", "categories", "store")
    consolidated = (
        products.where(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.min_by(desc, order_key).alias("d"),
            F.max("price").alias("price"),
            F.max("average_rating").alias("average_rating"),
            F.max("rating_number").alias("rating_number"),
        )
    )
    return consolidated.select(
        "parent_asin",
        F.col("d.title").alias("title"),
        F.col("d.main_category").alias("main_category"),
        F.col("d.categories").alias("categories"),
        category_leaf(F.col("d.categories")).alias("category_leaf"),
        "price", "average_rating", "rating_number",
        F.col("d.store").alias("store"),
    )


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("parent_asin").isNotNull() & F.col("rating").between(1, 5))


def stage_reviews_slim(slim: DataFrame) -> DataFrame:
    """Distinct valid slim reviews with typed review_date and review_month.

    A missing timestamp or user column (older outputs) becomes a typed NULL
    column before the rows are compared.
    """
    day = F.to_date(F.col("date"))
    typed = _valid(slim).select(
        F.col("parent_asin").cast("string"),
        optional_column(slim, "asin", "string").alias("asin"),
        optional_column(slim, "timestamp_ms", "bigint").alias("source_timestamp_ms"),
        optional_column(slim, "user_id", "string").alias("source_user_id"),
        day.alias("review_date"),
        F.trunc(day, "month").alias("review_month"),
        F.col("rating").cast("double"),
        F.coalesce(optional_column(slim, "verified_purchase", "boolean"), F.lit(False)).alias("verified_purchase"),
    )
    # Dealt out by product and day, the reviews can be counted by these without another shuffle.
    return deal_out(typed, ["parent_asin", "review_date"]).dropDuplicates()


def stage_reviews_full(full: DataFrame) -> DataFrame:
    """Latest review per (parent_asin, user_id, text): latest review_date,
    then larger helpful_vote, then smallest asin, then smallest review_title.
    NULL user_id forms its own group; text is compared exactly."""
    day = F.to_date(F.col("date"))
    order_key = F.struct(
        (-F.unix_date(day)).alias("k0"),
        F.col("helpful_vote").isNull().alias("k1"), (-F.col("helpful_vote")).alias("k2"),
        F.col("asin").isNull().alias("k3"), F.col("asin").alias("k4"),
        F.col("review_title").isNull().alias("k5"), F.col("review_title").alias("k6"),
        # Beyond the rule, a fixed order keeps reruns identical.
        F.col("verified_purchase").isNull().alias("k7"), F.col("verified_purchase").alias("k8"),
        F.col("rating").isNull().alias("k9"), F.col("rating").alias("k10"),
    )
    row = F.struct(
        F.col("asin"), day.alias("review_date"), F.col("rating").cast("double").alias("rating"),
        F.col("verified_purchase"), F.col("review_title"), F.col("helpful_vote").cast("int").alias("helpful_vote"),
    )
    keys = ["parent_asin", "user_id", "text"]
    latest = deal_out(_valid(full), keys).groupBy(*keys).agg(F.min_by(row, order_key).alias("r"))
    return latest.select(
        "parent_asin", "r.asin", "r.review_date", "r.rating", "r.verified_purchase",
        "r.review_title", "text", "r.helpful_vote", "user_id",
    )
