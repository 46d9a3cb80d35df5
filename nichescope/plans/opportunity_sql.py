"""Reference SQL (DuckDB dialect) of the niche score and the newcomer win
rates, built on the niche indicators of ``profile_sql``."""

from nichescope.plans.profile_sql import NICHE_INDICATOR_CTES
from nichescope.plans.warehouse_sql import over_warehouse

NICHE_SCORE_CTES = NICHE_INDICATOR_CTES + r"""
, big_niches AS (SELECT niche FROM niche_indicators WHERE n_months >= 6 AND avg_active_recent >= 20),
score_metrics AS (
  SELECT niche, contains_target, hexagon_products,
         CASE WHEN prior_reviews > 0 THEN recent_reviews / CAST(prior_reviews AS DOUBLE) - 1 END AS demand_growth,
         1 - avg_top5_share AS market_openness,
         low_rating_share AS quality_gap,
         CASE WHEN avg_active_recent <> 0 THEN new_products_recent / avg_active_recent END AS new_entry_intensity
  FROM niche_indicators
  WHERE CASE WHEN EXISTS (FROM big_niches) THEN niche IN (FROM big_niches) ELSE avg_active_recent >= 1 END
),
score_filled AS (
  SELECT *, CASE WHEN new_entry_intensity IS NOT NULL THEN 1 - least(new_entry_intensity, 1.0) END AS uncrowded
  FROM score_metrics
),
score_imputed AS (
  SELECT *, coalesce(demand_growth, median(demand_growth) OVER ()) AS f_g,
            coalesce(market_openness, median(market_openness) OVER ()) AS f_o,
            coalesce(quality_gap, median(quality_gap) OVER ()) AS f_q,
            coalesce(uncrowded, median(uncrowded) OVER ()) AS f_u
  FROM score_filled
),
score_z AS (
  SELECT *,
    CASE WHEN stddev_pop(f_g) OVER () > 0 THEN (f_g - avg(f_g) OVER ()) / stddev_pop(f_g) OVER () ELSE 0.0 END AS z_growth,
    CASE WHEN stddev_pop(f_o) OVER () > 0 THEN (f_o - avg(f_o) OVER ()) / stddev_pop(f_o) OVER () ELSE 0.0 END AS z_openness,
    CASE WHEN stddev_pop(f_q) OVER () > 0 THEN (f_q - avg(f_q) OVER ()) / stddev_pop(f_q) OVER () ELSE 0.0 END AS z_quality_gap,
    CASE WHEN stddev_pop(f_u) OVER () > 0 THEN (f_u - avg(f_u) OVER ()) / stddev_pop(f_u) OVER () ELSE 0.0 END AS z_uncrowded
  FROM score_imputed
),
niche_score AS (
  SELECT niche, CAST(row_number() OVER (ORDER BY opportunity_score DESC, niche) AS INTEGER) AS rank,
         opportunity_score, demand_growth, market_openness, quality_gap, new_entry_intensity, uncrowded,
         z_growth, z_openness, z_quality_gap, z_uncrowded, demand_growth IS NULL AS low_confidence,
         contains_target, hexagon_products
  FROM (SELECT *, 0.35 * z_growth + 0.25 * z_openness + 0.25 * z_quality_gap + 0.15 * z_uncrowded AS opportunity_score
        FROM score_z)
),
newcomer AS (
  SELECT n.*, s.opportunity_score, s.rank FROM (
    SELECT niche, count(*) AS n_launches,
           avg(CASE WHEN greatest(reviews_12m - reviews_90d, 0) >= 10 THEN 1.0 ELSE 0.0 END) AS newcomer_win_rate,
           median(CAST(greatest(reviews_12m - reviews_90d, 0) AS DOUBLE)) AS median_later_reviews
    FROM mart_launch GROUP BY niche HAVING count(*) >= 50) n
  LEFT JOIN niche_score s USING (niche)
)
"""


def over_scores(select: str) -> str:
    return over_warehouse(NICHE_SCORE_CTES + select)


NICHE_SCORE_SQL = over_scores("SELECT * FROM niche_score")

SCORECARD_SQL = over_scores("""
SELECT rank, niche, opportunity_score, demand_growth, market_openness, quality_gap, uncrowded, low_confidence,
       contains_target FROM niche_score WHERE rank <= 15""")

NEWCOMER_WINRATE_SQL = over_scores("SELECT * FROM newcomer")

WINRATE_SUMMARY_SQL = over_scores("""
SELECT count(*) AS n_niches, median(newcomer_win_rate) AS median_win_rate, min(newcomer_win_rate) AS min_win_rate,
       max(newcomer_win_rate) AS max_win_rate FROM newcomer""")

WINRATE_CORR_SQL = over_scores("""
SELECT CASE WHEN count(*) > 2 THEN corr(ln(1 + n_launches), newcomer_win_rate) END AS size_corr,
       CASE WHEN count(opportunity_score) > 2
            THEN corr(newcomer_win_rate, opportunity_score) FILTER (WHERE opportunity_score IS NOT NULL) END AS score_corr,
       count(*) AS n_size, count(opportunity_score) AS n_score
FROM newcomer""")

SMALL_WINNERS_SQL = over_scores("""
SELECT position, niche, n_launches, newcomer_win_rate, median_later_reviews FROM (
  SELECT CAST(row_number() OVER (ORDER BY newcomer_win_rate DESC, niche) AS INTEGER) AS position, *
  FROM newcomer WHERE n_launches BETWEEN 50 AND 300) WHERE position <= 6""")

FOCUS_POSITION_SQL = over_scores("""
SELECT 'Floating Shelves' AS niche, f.rate AS focus_win_rate,
       CASE WHEN f.rate IS NOT NULL THEN (SELECT avg(CASE WHEN newcomer_win_rate > f.rate THEN 1.0 ELSE 0.0 END) FROM newcomer) END
         AS share_higher,
       (SELECT count(*) FROM newcomer) AS n_niches
FROM (SELECT (SELECT newcomer_win_rate FROM newcomer WHERE niche = 'Floating Shelves') AS rate) f""")
