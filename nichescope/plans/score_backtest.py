"""Back-test of the opportunity score: did high scores come before growth and
before newcomers' success?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.plans.newcomer import later_reviews
from nichescope.plans.opportunity import niche_indicators, niche_score
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.store import Store


def opportunity_backtest(panel: DataFrame, dim: DataFrame, launch: DataFrame, years: range = range(2016, 2022),
                         settings: Settings = DEFAULT) -> DataFrame:
    """Rank and score of the niches as of the end of each year, from the panel
    up to then, with their growth and the newcomers' win rate in the year after.

    A year in which no niche can be scored has no rows.
    """
    def scored(year: int) -> DataFrame:
        last = F.lit(f"{year}-12-01").cast("date")
        past = niche_indicators(panel.where(F.col("review_month") <= last), dim, settings, last)
        return niche_score(past, settings, strict=False).select(F.lit(year).alias("score_year"), "niche", "rank", "opportunity_score")

    demand = panel.groupBy("niche", F.year("review_month").alias("year")).agg(F.sum("n_reviews").alias("n"))
    won = (F.col("later") >= settings.win_floor).cast("double")
    entries = later_reviews(launch).groupBy("niche", (F.col("launch_year") - 1).alias("score_year")).agg(
        F.count(F.lit(1)).alias("launches"), F.avg(won).alias("next_win_rate"))
    keys = ["niche", "score_year"]
    return (reduce(DataFrame.unionByName, map(scored, years))
            .join(demand.select("niche", F.col("year").alias("score_year"), F.col("n").alias("now")), keys, "left")
            .join(demand.select("niche", (F.col("year") - 1).alias("score_year"), F.col("n").alias("next")), keys, "left")
            .join(entries, keys, "left")
            .select("score_year", "niche", "rank", "opportunity_score",
                    (F.try_divide(F.coalesce("next", F.lit(0)).cast("double"), F.col("now")) - 1).alias("next_growth"),
                    F.coalesce("launches", F.lit(0)).cast("bigint").alias("next_launches"), "next_win_rate"))


def run_opportunity_backtest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the back-test and, per year, how the score correlates with what
    came after; returns the back-test.  No scored niche in any year is an error."""
    wh, store = shared_warehouse(spark, data_dir, settings), Store.of(spark, data_dir)
    rows = opportunity_backtest(wh.panel, wh.dim, wh.launch, settings=settings).persist()
    try:
        if rows.isEmpty():
            raise ValueError("no niche can be scored in any year")
        table = store.write("opportunity_backtest", rows)
    finally:
        rows.unpersist()
    store.write("opportunity_backtest_correlations", table.groupBy("score_year").agg(
        F.corr("opportunity_score", "next_growth").alias("growth_corr"), F.corr("opportunity_score", "next_win_rate").alias("win_rate_corr")))
    return table
