"""The niche of a product from the words of its title.

Products whose category path names no niche drop out of every analysis.  A
multinomial naive Bayes model learnt from all other products recovers it.  Both
the model and the scores are joins and sums: a word adds something only to the
niches that have it, and what a title without any common word scores depends on
its length alone.  So no product is compared with all niches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.operators.curves import attach_totals
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.store import Store


def title_words(products: DataFrame) -> DataFrame:
    """parent_asin, word and times: runs of two or more letters or digits."""
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]{2,}"), F.lit(0))
    return products.select("parent_asin", F.explode(words).alias("word")).groupBy("parent_asin", "word").agg(F.count(F.lit(1)).alias("times"))


def predicted_niches(training: DataFrame, products: DataFrame) -> DataFrame:
    """parent_asin, predicted_niche and confidence of ``products`` (parent_asin
    and title), learnt from ``training`` (with niche), by add-one smoothing and
    the shares of the niches; words that no training title has are ignored."""
    counts = title_words(training).join(training.select("parent_asin", "niche"), "parent_asin").groupBy("niche", "word").agg(F.sum("times").alias("n"))
    sizes = (training.groupBy("niche").agg(F.count(F.lit(1)).alias("products"))
             .join(counts.groupBy("niche").agg(F.sum("n").alias("words")), "niche", "left"))
    sizes = attach_totals(sizes, training.agg(F.count(F.lit(1)).alias("all_products")))
    niches = attach_totals(sizes, counts.agg(F.count_distinct("word").alias("vocabulary"))).select(
        "niche", F.log(F.col("products") / F.col("all_products")).alias("prior"),
        F.log(F.coalesce("words", F.lit(0)) + F.greatest("vocabulary", F.lit(1))).alias("rarity"))

    known = title_words(products).join(counts.select("word").distinct(), "word")
    lengths = products.select("parent_asin").join(known.groupBy("parent_asin").agg(F.sum("times").alias("length")), "parent_asin", "left").fillna(0, ["length"])
    plain = F.col("prior") - F.col("length") * F.col("rarity")
    # For each length of a title (a few hundred at most): the best niche by length alone, and the weight of all of them.
    longest = lengths.select(F.max("length")).scalar()
    by_length = niches.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), longest)).alias("length")).withColumn("plain", plain)
    top = by_length.groupBy("length").agg(F.max("plain").alias("top"), F.min_by("niche", F.struct(-F.col("plain"), "niche")).alias("top_niche"))
    weight = by_length.join(top, "length").groupBy("length", "top", "top_niche").agg(F.sum(F.exp(F.col("plain") - F.col("top"))).alias("weight"))

    met = (known.join(counts, "word").groupBy("parent_asin", "niche").agg(F.sum(F.col("times") * F.log(F.col("n") + 1)).alias("gain"))
           .join(lengths, "parent_asin").join(niches, "niche").withColumn("plain", plain).withColumn("score", F.col("plain") + F.col("gain")))
    best = met.groupBy("parent_asin").agg(F.max("score").alias("best"), F.min_by("niche", F.struct(-F.round("score", 9), "niche")).alias("met_niche"))
    # Weights relative to the best score, so that none overflows; the niches met leave their plain weight.
    shift = F.greatest("best", "top")
    sums = (met.join(best, "parent_asin").join(top.drop("top_niche"), "length").groupBy("parent_asin")
            .agg(F.sum(F.exp(F.col("score") - shift) - F.exp(F.col("plain") - shift)).alias("met_weight")))
    rated = lengths.join(weight, "length").join(best, "parent_asin", "left").join(sums, "parent_asin", "left")
    by_words = F.col("best").isNotNull() & (F.col("best") >= F.col("top"))
    total = F.coalesce("met_weight", F.lit(0.0)) + F.col("weight") * F.exp(F.col("top") - shift)
    return rated.select("parent_asin", F.when(by_words, F.col("met_niche")).otherwise(F.col("top_niche")).alias("predicted_niche"),
                        F.least(F.lit(1.0), 1 / total).alias("confidence"))


def niche_recovery(dim: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Niches for the products without a category leaf (part 'missing'), and for
    those first reviewed in the test year or later (part 'test'), whose known
    niche tells how good the model is.  It learns from all other products."""
    known = F.col("niche") != settings.other_niche
    late = F.coalesce(F.year("first_review_date") >= settings.test_year, F.lit(False))
    part = F.when(F.col("category_leaf").isNull(), "missing").when(known & late, "test").when(known, "train")
    rows = dim.select("parent_asin", "title", "niche", part.alias("part"))
    training, asked = rows.where("part = 'train'"), rows.where("part in ('test', 'missing')")
    if training.isEmpty():
        raise ValueError("no product has a niche to learn from")
    return asked.join(predicted_niches(training, asked), "parent_asin").select(
        "parent_asin", "part", F.when(F.col("part") == "test", F.col("niche")).alias("known_niche"), "predicted_niche", "confidence")


def run_niche_recovery(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the niche assignments, and the share of right ones on the test
    part; returns the assignments as written."""
    store = Store.of(spark, data_dir)
    found = store.write("niche_recovery", niche_recovery(shared_warehouse(spark, data_dir, settings).dim, settings))
    store.write("niche_recovery_quality", found.where("part = 'test'").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("known_niche") == F.col("predicted_niche")).cast("double")).alias("share_right")))
    return found
