"""Gaps in the offer: colours and materials that draw more reviews than their
niche does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.functions.columns import safe_ratio
from nichescope.plans.newcomer import later_reviews
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.feed import allow_repeated_keys, parsed_object

ATTRIBUTES = {"color": "Color", "material": "Material"}


def offered_values(raw_products: DataFrame) -> DataFrame:
    """parent_asin, attribute and value, once each: the texts that the details
    of a product (a JSON object) name for an attribute, in lower case.  Details
    of any other form name none."""
    allow_repeated_keys(raw_products)

    def text(field: str) -> F.Column:
        value = F.try_variant_get("details", f"$.{field}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.trim(F.lower(F.try_variant_get("details", f"$.{field}", "string"))))

    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), text(field).alias("value")) for name, field in ATTRIBUTES.items()])
    parsed = raw_products.where(F.col("parent_asin").isNotNull()).select("parent_asin", parsed_object("details").alias("details"))
    return parsed.select("parent_asin", F.inline(pairs)).where("value <> ''").distinct()


def attribute_gaps(offered: DataFrame, dim: DataFrame, launch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per niche, attribute and value: products and their reviews, the reviews
    per product against those of all products of the niche that name the
    attribute (above 1: a gap), and how the launches with it fared."""
    won = later_reviews(launch).select("parent_asin", (F.col("later") >= settings.win_floor).cast("double").alias("won"))
    products = (dim.where(F.col("niche") != settings.other_niche)
                .select("parent_asin", "niche", F.coalesce("n_reviews_in_period", F.lit(0)).alias("n")).join(won, "parent_asin", "left"))
    keys = ["niche", "attribute"]
    average = lambda rows: rows.agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_reviews"),
                                    F.count("won").alias("n_launches"), F.avg("won").alias("win_rate"))
    values = average(offered.join(products, "parent_asin").groupBy(*keys, "value"))
    everyone = average(offered.select("parent_asin", "attribute").distinct().join(products, "parent_asin").groupBy(*keys)).select(
        *keys, safe_ratio(F.col("n_reviews"), F.col("n_products")).alias("usual"))
    return values.join(everyone, keys).select(
        *keys, "value", "n_products", "n_reviews",
        safe_ratio(safe_ratio(F.col("n_reviews"), F.col("n_products")), F.col("usual")).alias("demand_ratio"), "n_launches", "win_rate")


def attribute_gaps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, data_dir)
    return attribute_gaps(offered_values(wh.raw_products), wh.dim, wh.launch)
