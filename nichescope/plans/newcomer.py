"""Newcomer win rate: how often a new launch gains real traction.

A launch wins when its later reviews (months 3 to 12 after launch) reach an
absolute floor.  Win rates are aggregated per niche from the launch cohort,
then compared with niche size and with the opportunity score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from nichescope.plans.opportunity import niche_indicators, niche_score
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.store import Store


def later_reviews(launch: DataFrame) -> DataFrame:
    """Launches with ``later`` = greatest(reviews_12m - reviews_90d, 0)."""
    return launch.withColumn("later", F.greatest(F.col("reviews_12m") - F.col("reviews_90d"), F.lit(0)))


def newcomer_winrate(launch: DataFrame, scored: DataFrame, settings: Settings = DEFAULT,
                     strict: bool = True) -> DataFrame:
    """Per niche with at least ``min_launches`` launches: launch count, share
    of launches whose later reviews reach ``win_floor``, median later reviews
    (exact, mean of the middle pair for even counts), and the niche's score
    and rank when it is scored.  No niche with enough launches is an error
    (with ``strict``)."""
    per_niche = (
        later_reviews(launch).groupBy("niche").agg(
            F.count(F.lit(1)).alias("n_launches"),
            F.avg((F.col("later") >= settings.win_floor).cast("double")).alias("newcomer_win_rate"),
            F.median(F.col("later").cast("double")).alias("median_later_reviews"))
        .where(F.col("n_launches") >= settings.min_launches)
    )
    if strict and per_niche.isEmpty():
        raise ValueError(f"no niche has {settings.min_launches} launches")
    return per_niche.join(scored.select("niche", "opportunity_score", "rank"), "niche", "left").select(
        "niche", "n_launches", "newcomer_win_rate", "median_later_reviews", "opportunity_score", "rank")


def winrate_summary(rates: DataFrame) -> DataFrame:
    """Count, median, minimum and maximum of the niche win rates."""
    return rates.agg(
        F.count(F.lit(1)).alias("n_niches"),
        F.median("newcomer_win_rate").alias("median_win_rate"),
        F.min("newcomer_win_rate").alias("min_win_rate"),
        F.max("newcomer_win_rate").alias("max_win_rate"),
    )


def winrate_correlations(rates: DataFrame) -> DataFrame:
    """Correlation of the win rate with log niche size and with the
    opportunity score; NULL with two rows or fewer, or a zero variance."""
    size = F.log1p(F.col("n_launches").cast("double"))
    scored = F.col("opportunity_score").isNotNull()
    n_size = F.count(F.lit(1))
    n_score = F.count(F.when(scored, 1))
    size_corr = F.corr(size, F.col("newcomer_win_rate"))
    score_corr = F.corr(F.when(scored, F.col("newcomer_win_rate")), F.col("opportunity_score"))
    return rates.agg(
        F.when(n_size > 2, size_corr).alias("size_corr"),
        F.when(n_score > 2, score_corr).alias("score_corr"),
        n_size.alias("n_size"),
        n_score.alias("n_score"),
    ).select(
        *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in ("size_corr", "score_corr")],
        "n_size", "n_score")


def small_winners(rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Best win rates among niches with ``min_launches`` to
    ``small_niche_max_launches`` launches (a top-k report)."""
    small = rates.where(F.col("n_launches").between(settings.min_launches, settings.small_niche_max_launches))
    w = Window.partitionBy().orderBy(F.col("newcomer_win_rate").desc(), F.col("niche"))
    return (small.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= settings.n_small_winners)
            .select("position", "niche", "n_launches", "newcomer_win_rate", "median_later_reviews"))


def focus_position(rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The focus niche's win rate and the share of niches with a strictly
    higher one."""
    focus = F.lit(settings.focus_niche)
    focus_rate = F.max(F.when(F.col("niche") == focus, F.col("newcomer_win_rate"))).over(Window.partitionBy())
    return (rates.withColumn("_focus", focus_rate)
            .agg(F.max("_focus").alias("focus_win_rate"),
                 F.avg((F.col("newcomer_win_rate") > F.col("_focus")).cast("double")).alias("share_higher"),
                 F.count(F.lit(1)).alias("n_niches"))
            .select(focus.alias("niche"), "focus_win_rate", "share_higher", "n_niches"))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def _rates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    wh = shared_warehouse(spark, data_dir, settings)
    scored = niche_score(niche_indicators(wh.panel, wh.dim, settings), settings, strict=False)
    return newcomer_winrate(wh.launch, scored, settings)


def run_newcomer_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the newcomer table in place of the last one and return it as
    written.  Without a niche of enough launches nothing is written."""
    return Store.of(spark, data_dir).write("newcomer_winrate", _rates(spark, data_dir, settings))


def newcomer_winrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)


def winrate_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return winrate_summary(_rates(spark, data_dir))


def winrate_corr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return winrate_correlations(_rates(spark, data_dir))


def small_winners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_winners(_rates(spark, data_dir))


def focus_position_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return focus_position(_rates(spark, data_dir))
