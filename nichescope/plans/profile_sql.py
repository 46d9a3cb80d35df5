"""Reference SQL (DuckDB dialect) of the data-quality profile, the
exploratory rollups and the niche indicators, built on the warehouse SQL
CTEs."""

from nichescope.plans.warehouse_sql import over_warehouse

SLIM_COLUMNS = ["parent_asin", "asin", "timestamp_ms", "date", "rating", "verified_purchase", "user_id"]

QUALITY_NULLS_SQL = over_warehouse(
    ", shares AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_share FROM slim"
        for c in SLIM_COLUMNS) + ")\n"
    """SELECT position, column_name, null_share, n_rows FROM (
  SELECT CAST(row_number() OVER (ORDER BY null_share DESC, column_name) AS INTEGER) AS position, column_name,
         CAST(null_share AS DOUBLE) AS null_share, (SELECT count(*) FROM slim) AS n_rows FROM shares)
WHERE position <= 5""")

QUALITY_DATES_SQL = over_warehouse("""
SELECT count(*) AS n_rows, CAST(min(date) AS DATE) AS min_date, CAST(max(date) AS DATE) AS max_date,
       count(DISTINCT parent_asin) AS n_products FROM slim""")

QUALITY_RATINGS_SQL = over_warehouse("""
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM slim)::DOUBLE AS share FROM slim GROUP BY rating""")

QUALITY_DUPS_SQL = over_warehouse("""
SELECT n_rows, n_distinct, CASE WHEN n_rows > 0 THEN 1 - n_distinct / n_rows::DOUBLE END AS dup_rate
FROM (SELECT (SELECT count(*) FROM slim) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM slim)) AS n_distinct)""")

EDA_YEAR_SQL = over_warehouse("""
SELECT CAST(year(review_date) AS INTEGER) AS review_year, count(*) AS n_reviews,
       count(DISTINCT parent_asin) AS n_products FROM stg_review_slim GROUP BY 1""")

EDA_MONTH_SQL = over_warehouse("SELECT review_month, count(*) AS n_reviews FROM stg_review_slim GROUP BY 1")

EDA_COHORT_SQL = over_warehouse("""
SELECT launch_year, count(*) AS n_launches, avg(reviews_90d) AS mean_reviews_90d FROM mart_launch GROUP BY 1""")

EDA_HIST_SQL = over_warehouse("""
SELECT bin, CAST(bin * 0.25 AS DOUBLE) AS bin_start, count(*) AS n FROM (
  SELECT CAST(floor(ln(1 + reviews_90d) / 0.25) AS INTEGER) AS bin FROM mart_launch) GROUP BY bin""")

ROLLING_DEMAND_SQL = over_warehouse("""
SELECT review_month, n_reviews,
       CASE WHEN count(*) OVER w = 12 THEN avg(n_reviews) OVER w END AS moving_mean_12,
       CASE WHEN datediff('month', review_month, (SELECT max(review_month) FROM niche_monthly)) < 12 THEN 'recent'
            WHEN datediff('month', review_month, (SELECT max(review_month) FROM niche_monthly)) < 24 THEN 'prior' END AS period
FROM (SELECT review_month, CAST(sum(n_reviews) AS BIGINT) AS n_reviews FROM niche_monthly GROUP BY 1)
WINDOW w AS (ORDER BY review_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)""")

NICHE_INDICATOR_CTES = r"""
, last_month AS (SELECT max(review_month) AS m FROM niche_monthly),
this_year AS (
  SELECT niche, sum(n_reviews) AS reviews, sum(n_new_products) AS entrants, avg(n_active_products) AS active,
         sum(n_reviews * top5_review_share) AS top5, sum(n_reviews * low_rating_share) AS low
  FROM niche_monthly, last_month WHERE review_month > m - INTERVAL 12 MONTH GROUP BY niche
),
year_before AS (
  SELECT niche, sum(n_reviews) AS reviews FROM niche_monthly, last_month
  WHERE review_month BETWEEN m - INTERVAL 23 MONTH AND m - INTERVAL 12 MONTH GROUP BY niche
),
flags AS (
  SELECT niche, CAST(bool_or(in_target_niche) AS INTEGER) AS contains_target, count_if(is_hexagon) AS hexagon_products
  FROM dim_product GROUP BY niche
),
niche_indicators AS (
  SELECT niche, n_months, CAST(y.reviews AS BIGINT) AS recent_reviews, CAST(b.reviews AS BIGINT) AS prior_reviews,
         y.active AS avg_active_recent, y.top5 / y.reviews AS avg_top5_share, y.low / y.reviews AS low_rating_share,
         CAST(y.entrants AS BIGINT) AS new_products_recent, contains_target, hexagon_products
  FROM (SELECT niche, count(*) AS n_months FROM niche_monthly GROUP BY niche)
  LEFT JOIN this_year y USING (niche) LEFT JOIN year_before b USING (niche) LEFT JOIN flags USING (niche)
)
"""


def over_indicators(select: str) -> str:
    return over_warehouse(NICHE_INDICATOR_CTES + select)


NICHE_INDICATORS_SQL = over_indicators("SELECT * FROM niche_indicators")

EDA_THIN_SQL = over_indicators("""
SELECT count(*) AS n_niches,
       count(*) FILTER (WHERE n_months >= 6 AND coalesce(avg_active_recent, 0) >= 20) AS n_kept,
       count(*) FILTER (WHERE n_months < 6) AS n_short,
       count(*) FILTER (WHERE n_months >= 6 AND coalesce(avg_active_recent, 0) < 20) AS n_small
FROM niche_indicators""")
