"""Niche opportunity: indicators, score, rank and its stability.

All tables here are niche-level (one row per category leaf that survived the
small-leaf merge, about a thousand on the full catalogue), derived from the
niche-by-month panel.  Statistics over all niches (medians, means, standard
deviations, the overall rank) are computed with whole-table windows on these
niche-level tables only; no review-level data ever meets such a window.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from nichescope.functions.columns import months_between_starts
from nichescope.plans.warehouse import shared_warehouse
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.store import Store

METRICS = ("demand_growth", "market_openness", "quality_gap", "uncrowded")
Z_COLUMNS = ("z_growth", "z_openness", "z_quality_gap", "z_uncrowded")


def all_niches() -> Window:
    """Whole-table window over a niche-level table (bounded by the niche
    count)."""
    return Window.partitionBy()


def niche_indicators(panel: DataFrame, dim: DataFrame, settings: Settings = DEFAULT,
                     last_month: Column | None = None) -> DataFrame:
    """Per niche: panel months, recent and prior demand, recent activity,
    concentration, low-rating share, new entrants and target flags.  Periods
    count back from ``last_month``, by default the latest one of the panel."""
    if last_month is None:
        last_month = panel.select(F.max("review_month")).scalar()
    m_ago = months_between_starts(last_month, F.col("review_month"))
    recent = m_ago < settings.recent_months
    prior = (m_ago >= settings.recent_months) & (m_ago < settings.recent_months + settings.prior_months)
    per_niche = (
        panel.groupBy("niche").agg(
            F.count(F.lit(1)).alias("n_months"),
            F.sum(F.when(recent, F.col("n_reviews"))).alias("recent_reviews"),
            F.sum(F.when(prior, F.col("n_reviews"))).alias("prior_reviews"),
            F.avg(F.when(recent, F.col("n_active_products"))).alias("avg_active_recent"),
            F.sum(F.when(recent, F.col("top5_review_share") * F.col("n_reviews"))).alias("_top5_w"),
            F.sum(F.when(recent, F.col("low_rating_share") * F.col("n_reviews"))).alias("_low_w"),
            F.sum(F.when(recent, F.col("n_new_products"))).alias("new_products_recent"),
        )
    )
    flags = dim.groupBy("niche").agg(
        F.max(F.col("in_target_niche").cast("int")).alias("contains_target"),
        F.count(F.when(F.col("is_hexagon"), 1)).alias("hexagon_products"),
    )
    return (
        per_niche.join(flags, "niche", "left")
        .select(
            "niche", "n_months", "recent_reviews", "prior_reviews", "avg_active_recent",
            F.try_divide(F.col("_top5_w"), F.col("recent_reviews").cast("double")).alias("avg_top5_share"),
            F.try_divide(F.col("_low_w"), F.col("recent_reviews").cast("double")).alias("low_rating_share"),
            "new_products_recent",
            F.coalesce(F.col("contains_target"), F.lit(0)).cast("int").alias("contains_target"),
            F.coalesce(F.col("hexagon_products"), F.lit(0)).cast("bigint").alias("hexagon_products"),
        )
    )


def _reaches(min_months: int, min_active: float) -> Column:
    return (F.col("n_months") >= min_months) & (F.coalesce(F.col("avg_active_recent"), F.lit(0.0)) >= min_active)


def without_thin_niches(indicators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The niches with enough months and active products.  Where no niche has
    them, as on a small sample, one month and one active product are enough."""
    passes = _reaches(settings.min_months, settings.min_active_products)
    return (indicators.withColumn("_any", F.coalesce(F.max(passes).over(all_niches()), F.lit(False)))
            .where(F.when(F.col("_any"), passes).otherwise(_reaches(1, 1.0))).drop("_any"))


def thin_niche_counts(indicators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How many niches the thin-niche filter keeps, and why the rest go."""
    active = F.coalesce(F.col("avg_active_recent"), F.lit(0.0))
    return indicators.agg(
        F.count(F.lit(1)).alias("n_niches"),
        F.count(F.when(_reaches(settings.min_months, settings.min_active_products), 1)).alias("n_kept"),
        F.count(F.when(F.col("n_months") < settings.min_months, 1)).alias("n_short"),
        F.count(F.when((F.col("n_months") >= settings.min_months) & (active < settings.min_active_products), 1))
        .alias("n_small"),
    )


SCORE_COLUMNS = ["niche", "rank", "opportunity_score", "demand_growth", "market_openness", "quality_gap",
                 "new_entry_intensity", "uncrowded", "z_growth", "z_openness", "z_quality_gap", "z_uncrowded",
                 "low_confidence", "contains_target", "hexagon_products"]


def niche_score(indicators: DataFrame, settings: Settings = DEFAULT, strict: bool = True) -> DataFrame:
    """Score and rank niches by entry opportunity.

    Thin niches are dropped (see ``without_thin_niches``); no niche left is an
    error (with ``strict``; otherwise the result is empty).  The four metrics are
    median-imputed over kept niches, z-scored with the population deviation
    and combined with ``settings.weights``; rank 1 is the best score, niche
    name ascending on ties.
    """
    kept = without_thin_niches(indicators, settings)
    if strict and kept.isEmpty():
        raise ValueError("no niche passes the thin-niche filter")
    intensity = F.try_divide(F.col("new_products_recent").cast("double"),
                             F.when(F.col("avg_active_recent") != 0, F.col("avg_active_recent")))
    metrics = kept.select(
        "niche", "contains_target", "hexagon_products",
        F.when(F.col("prior_reviews") > 0,
               F.col("recent_reviews") / F.col("prior_reviews").cast("double") - 1).alias("demand_growth"),
        (1 - F.col("avg_top5_share")).alias("market_openness"),
        F.col("low_rating_share").alias("quality_gap"),
        intensity.alias("new_entry_intensity"),
    ).withColumn("uncrowded", F.when(F.col("new_entry_intensity").isNotNull(),
                                     1 - F.least(F.col("new_entry_intensity"), F.lit(1.0))))
    filled = metrics.select("*", *[F.coalesce(F.col(m), F.median(m).over(all_niches())).alias(f"_f_{m}")
                                   for m in METRICS])
    zcols = []
    for m, z in zip(METRICS, Z_COLUMNS):
        mean = F.avg(f"_f_{m}").over(all_niches())
        sd = F.stddev_pop(f"_f_{m}").over(all_niches())
        zcols.append(F.when(sd.isNotNull() & (sd > 0) & ~F.isnan(sd), (F.col(f"_f_{m}") - mean) / sd)
                     .otherwise(F.lit(0.0)).alias(z))
    scored = filled.select("*", *zcols)
    w = settings.weights
    score = sum((F.lit(wi) * F.col(z) for wi, z in zip(w, Z_COLUMNS)), F.lit(0.0))
    ranked = (scored.withColumn("opportunity_score", score)
              .withColumn("rank", F.row_number().over(
                  all_niches().orderBy(F.col("opportunity_score").desc(), F.col("niche"))))
              .withColumn("low_confidence", F.col("demand_growth").isNull()))
    return ranked.select(*SCORE_COLUMNS)


def weight_draws(settings: Settings = DEFAULT) -> list[tuple[int, tuple[float, ...]]]:
    """The perturbed weight vectors: ``n_weight_draws`` Dirichlet draws with
    parameters alpha × default weights, from a seeded generator so reruns
    agree.  A small parameter table (draws × 4 numbers)."""
    rng = np.random.default_rng(settings.seed)
    alpha = settings.dirichlet_alpha * np.asarray(settings.weights, dtype=float)
    draws = rng.dirichlet(alpha, size=settings.n_weight_draws)
    return [(i, tuple(float(x) for x in row)) for i, row in enumerate(draws)]


def ranks_under_draws(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(draw, niche, rank, base_rank): each niche ranked under every weight
    draw.  The draws travel as one literal (JSON) and are exploded per niche, so the work is niches × draws with no join; each rank window holds
    one draw's niches."""
    table = [{"draw": i, **{f"w{j}": x for j, x in enumerate(ws)}} for i, ws in weight_draws(settings)]
    fields = ", ".join(["draw: int", *[f"w{j}: double" for j in range(len(Z_COLUMNS))]])
    draws = F.from_json(F.lit(json.dumps(table)), f"array<struct<{fields}>>")
    exploded = scored.select("niche", F.col("rank").alias("base_rank"), *Z_COLUMNS,
                             F.explode(draws).alias("d"))
    score = sum((F.col(f"d.w{j}") * F.col(z) for j, z in enumerate(Z_COLUMNS)), F.lit(0.0))
    w = Window.partitionBy("draw").orderBy(F.col("_score").desc(), F.col("niche"))
    return (exploded.select("niche", "base_rank", F.col("d.draw").alias("draw"), score.alias("_score"))
            .withColumn("rank", F.row_number().over(w)).drop("_score"))


def rank_sensitivity(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per niche: median, 10th and 90th percentile rank over the draws, and
    the share of draws that put it in the top ``top_n``."""
    ranks = ranks_under_draws(scored, settings)
    pct = F.percentile(F.col("rank"), [0.5, 0.1, 0.9])
    return (ranks.groupBy("niche")
            .agg(pct.alias("_p"), F.avg((F.col("rank") <= settings.top_n).cast("double")).alias("p_top5"))
            .select("niche", F.col("_p")[0].alias("rank_median"), F.col("_p")[1].alias("rank_p10"),
                    F.col("_p")[2].alias("rank_p90"), "p_top5"))


def rank_correlation(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean over draws of the Pearson correlation between a draw's ranks and
    the default ranks; NULL with fewer than two niches."""
    per_draw = ranks_under_draws(scored, settings).groupBy("draw").agg(
        F.corr(F.col("rank").cast("double"), F.col("base_rank").cast("double")).alias("c"),
        F.count(F.lit(1)).alias("n"))
    return per_draw.agg(
        F.when(F.max("n") >= 2, F.avg("c")).alias("mean_rank_corr"),
        F.count(F.lit(1)).cast("int").alias("n_draws"),
        F.max("n").cast("bigint").alias("n_niches"),
    )


def score_with_stability(indicators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The full niche score table: score and rank, the metrics with their
    inputs and z-scores, and how stable the rank is under other weights."""
    scored = niche_score(indicators, settings)
    inputs = indicators.select("niche", "n_months", "recent_reviews", "prior_reviews", "avg_top5_share",
                               "low_rating_share")
    return (scored.join(inputs, "niche").join(rank_sensitivity(scored, settings), "niche", "left")
            .select("niche", "rank", "opportunity_score", "n_months", "recent_reviews", "prior_reviews", *METRICS,
                    "new_entry_intensity", "avg_top5_share", "low_rating_share",
                    F.col("z_growth").alias("z_demand_growth"), F.col("z_openness").alias("z_market_openness"),
                    "z_quality_gap", "z_uncrowded", F.col("rank_median").alias("median_rank"), "rank_p10", "rank_p90",
                    F.col("p_top5").alias("prob_top_n"), "low_confidence", "contains_target", "hexagon_products"))


def rank_intervals(table: DataFrame, top: int = 12) -> DataFrame:
    """Median rank and its 10 to 90 % interval for the best-scored niches."""
    return table.where(F.col("rank") <= top).select("rank", "niche", "median_rank", "rank_p10", "rank_p90")


def scorecard(scored: DataFrame, size: int = 15) -> DataFrame:
    """The best ``size`` niches with their metrics."""
    return scored.where(F.col("rank") <= size).select(
        "rank", "niche", "opportunity_score", "demand_growth", "market_openness", "quality_gap", "uncrowded",
        "low_confidence", "contains_target")


def focus_niche(scored: DataFrame) -> DataFrame:
    """The seller's niche: most sub-type products (if any, ties to the smaller
    name), else the best-ranked niche holding target products, else none."""
    cls = F.when(F.col("hexagon_products") > 0, 0).when(F.col("contains_target") == 1, 1)
    return (scored.withColumn("_cls", cls).where(F.col("_cls").isNotNull())
            .orderBy("_cls", F.when(F.col("_cls") == 0, -F.col("hexagon_products")),
                     F.when(F.col("_cls") == 0, F.col("niche")), "rank", "niche")
            .limit(1)
            .select("niche", "rank", "opportunity_score", "hexagon_products"))


def score_decomposition(scored: DataFrame, settings: Settings = DEFAULT, top: int = 8) -> DataFrame:
    """Per-metric contribution (weight × z) for the top niches plus the
    seller's niche."""
    focus = focus_niche(scored).select(F.col("niche").alias("_focus"))
    chosen = (scored.join(focus, scored["niche"] == focus["_focus"], "left")
              .withColumn("is_focus", F.col("_focus").isNotNull())
              .where((F.col("rank") <= top) | F.col("is_focus")))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(w).alias("weight"), F.col(z).alias("z"))
                      for m, w, z in zip(METRICS, settings.weights, Z_COLUMNS)])
    return (chosen.select("niche", "rank", "is_focus", F.inline(pairs))
            .select("niche", "rank", "metric", "weight", "z", (F.col("weight") * F.col("z")).alias("contribution"),
                    "is_focus"))


def niche_archetype(scored: DataFrame) -> DataFrame:
    """Growing/flat × open/concentrated label per scored niche, with the
    number of niches per label."""
    growing = F.coalesce(F.col("demand_growth") > 0, F.lit(False))
    is_open = F.coalesce(F.col("market_openness") >= F.median("market_openness").over(all_niches()), F.lit(False))
    labelled = scored.select(
        "niche", "demand_growth", "market_openness",
        F.concat(F.when(growing, "growing").otherwise("flat"), F.lit("_"),
                 F.when(is_open, "open").otherwise("concentrated")).alias("archetype"))
    return labelled.withColumn("n_in_archetype", F.count(F.lit(1)).over(Window.partitionBy("archetype")))


def rolling_demand(panel: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly review totals with a 12-row moving mean (full windows only)
    and recent/prior period tags.  The month table is bounded by the time
    span, not by the data volume."""
    monthly = panel.groupBy("review_month").agg(F.sum("n_reviews").alias("n_reviews"))
    ordered = Window.partitionBy().orderBy("review_month")
    frame = ordered.rowsBetween(-11, 0)
    last = F.max("review_month").over(Window.partitionBy())
    m_ago = months_between_starts(last, F.col("review_month"))
    return monthly.select(
        "review_month", "n_reviews",
        F.when(F.count(F.lit(1)).over(frame) == 12, F.avg("n_reviews").over(frame)).alias("moving_mean_12"),
        F.when(m_ago < settings.recent_months, "recent")
        .when(m_ago < settings.recent_months + settings.prior_months, "prior").alias("period"))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def _indicators(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    wh = shared_warehouse(spark, data_dir, settings)
    return niche_indicators(wh.panel, wh.dim, settings)


def _scored(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return niche_score(_indicators(spark, data_dir, settings), settings)


def niche_indicators_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir)


def niche_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir)


def run_niche_score(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the full niche score table, the rank intervals of its best niches
    and the number of thin niches left out; returns the table as written."""
    store, indicators = Store.of(spark, data_dir), _indicators(spark, data_dir, settings)
    written = store.write("niche_score", score_with_stability(indicators, settings))
    store.write("rank_intervals", rank_intervals(written))
    store.write("thin_niches", thin_niche_counts(indicators, settings))
    return written


def rank_sensitivity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_sensitivity(_scored(spark, data_dir))


def rank_spearman_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_correlation(_scored(spark, data_dir))


def scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(_scored(spark, data_dir))


def focus_niche_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return focus_niche(_scored(spark, data_dir))


def score_decomposition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_decomposition(_scored(spark, data_dir))


def niche_archetype_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return niche_archetype(_scored(spark, data_dir))


def rolling_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_demand(shared_warehouse(spark, data_dir).panel)


def thin_niche_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return thin_niche_counts(_indicators(spark, data_dir))
