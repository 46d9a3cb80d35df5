"""The entry decision: one row per scored niche with everything that speaks for
or against entering it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.plans.cohort import settled_label
from nichescope.plans.complaints import AspectDictionary, low_text_reviews, tag_aspects
from nichescope.plans.newcomer import newcomer_winrate
from nichescope.plans.opportunity import niche_archetype, niche_indicators, niche_score
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.store import Store
from nichescope.sources.tables import ASPECT_PHRASES, read_table


def main_complaints(fct: DataFrame, dictionary: AspectDictionary, settings: Settings = DEFAULT) -> DataFrame:
    """Per niche the number of low-rated text reviews, the aspect that most of
    them complain about (ties to the smaller name) and its share.  Both are NULL
    where no review names an aspect."""
    tagged = tag_aspects(low_text_reviews(fct, settings), dictionary)
    sizes = tagged.groupBy("niche").agg(F.count(F.lit(1)).alias("n_low"))
    aspects = tagged.select("niche", F.explode("aspects").alias("aspect")).groupBy("niche", "aspect").agg(F.count(F.lit(1)).alias("n"))
    main = aspects.groupBy("niche").agg(F.min(F.struct((-F.col("n")).alias("n"), "aspect")).alias("main"))
    return sizes.join(main, "niche", "left").select(
        "niche", "n_low", F.col("main.aspect").alias("main_complaint"), (-F.col("main.n") / F.col("n_low")).alias("complaint_share"))


def entry_playbook(scored: DataFrame, rates: DataFrame, complaints: DataFrame, labels: DataFrame) -> DataFrame:
    """Opportunity, newcomers' odds, main complaint and settling threshold of
    every scored niche, whatever the other tables lack."""
    thresholds = labels.groupBy("niche").agg(F.max("settle_thr").alias("settle_threshold"))
    archetype = niche_archetype(scored).select("niche", "archetype")
    return (scored.join(archetype, "niche").join(rates.select("niche", "newcomer_win_rate"), "niche", "left")
            .join(complaints, "niche", "left").join(thresholds, "niche", "left")
            .select("niche", "rank", "opportunity_score", "archetype", (F.col("archetype") == "growing_open").alias("candidate"),
                    "newcomer_win_rate", F.coalesce("n_low", F.lit(0)).cast("bigint").alias("n_low"), "main_complaint",
                    "complaint_share", "settle_threshold"))


def run_entry_playbook(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the decision table in place of the last one and return it.  No
    niche that can be scored is an error."""
    wh = shared_warehouse(spark, data_dir, settings)
    scored = niche_score(niche_indicators(wh.panel, wh.dim, settings), settings)
    dictionary = AspectDictionary.from_table(read_table(spark, data_dir, ASPECT_PHRASES))
    return Store.of(spark, data_dir).write("entry_playbook", entry_playbook(
        scored, newcomer_winrate(wh.launch, scored, settings, strict=False), main_complaints(wh.fct, dictionary, settings),
        settled_label(wh.launch, settings)))
