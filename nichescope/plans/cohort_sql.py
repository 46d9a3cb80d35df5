"""Reference SQL (DuckDB dialect) of the cohort label, features, split and
the evaluation of the stand-in score.

Built on the warehouse SQL CTEs; each constant computes one
result straight from the input tables.  Average precision, ROC-AUC and the
curve are written with plain cumulative window sums over distinct scores.
"""

from nichescope.plans.warehouse_sql import WAREHOUSE_CTES

COHORT_CTES = r"""
lab_rows AS (
  SELECT parent_asin, niche, launch_year, CAST(reviews_12m - reviews_90d AS BIGINT) AS later_reviews FROM mart_launch
),
lab_thr AS (
  SELECT niche, quantile_cont(later_reviews, 0.75) AS thr
  FROM lab_rows WHERE launch_year <= 2020 AND later_reviews IS NOT NULL GROUP BY niche
),
settled_label AS (
  SELECT r.parent_asin, r.niche, r.launch_year, r.later_reviews,
         greatest(coalesce(t.thr, 0.0), 3.0) AS settle_thr,
         CASE WHEN r.later_reviews >= greatest(coalesce(t.thr, 0.0), 3.0) THEN 1 ELSE 0 END AS settled
  FROM lab_rows r LEFT JOIN lab_thr t USING (niche)
),
standin AS (
  SELECT s.parent_asin, s.launch_year, m.reviews_90d, s.settled AS label,
         round(CAST(m.reviews_90d AS DOUBLE) / (m.reviews_90d + 5), 4) AS score
  FROM settled_label s JOIN mart_launch m USING (parent_asin)
),
test_set AS (SELECT * FROM standin WHERE launch_year = 2022),
valid_set AS (SELECT * FROM standin WHERE launch_year = 2021),
test_curve AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC) AS cum_pos,
         sum(neg) OVER (ORDER BY score DESC) AS cum_neg
  FROM (SELECT score, sum(label)::DOUBLE AS pos, sum(1 - label)::DOUBLE AS neg FROM test_set GROUP BY score)
),
valid_candidates AS (
  SELECT DISTINCT unnest(quantile_cont(score, [0.5 + i * (0.99 - 0.5) / 49 FOR i IN range(50)])) AS threshold
  FROM valid_set
),
valid_mcc AS (
  SELECT threshold,
         CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
              THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END AS mcc
  FROM (
    SELECT c.threshold,
           sum(CASE WHEN v.score >= c.threshold AND v.label = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
           sum(CASE WHEN v.score >= c.threshold AND v.label = 0 THEN 1 ELSE 0 END)::DOUBLE AS fp,
           sum(CASE WHEN v.score < c.threshold AND v.label = 1 THEN 1 ELSE 0 END)::DOUBLE AS fn,
           sum(CASE WHEN v.score < c.threshold AND v.label = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
    FROM valid_candidates c CROSS JOIN valid_set v GROUP BY c.threshold)
),
chosen AS (
  SELECT coalesce((SELECT threshold FROM valid_mcc ORDER BY mcc DESC, threshold LIMIT 1), 0.5) AS threshold,
         coalesce((SELECT mcc FROM valid_mcc ORDER BY mcc DESC, threshold LIMIT 1), 0.0) AS mcc
)
"""


def over_cohort(select: str) -> str:
    """A full query: the warehouse and cohort CTEs followed by ``select``."""
    return "WITH " + WAREHOUSE_CTES.strip() + ",\n" + COHORT_CTES.strip() + "\n" + select


SETTLED_LABEL_SQL = over_cohort("SELECT * FROM settled_label")

COHORT_FEATURES_SQL = over_cohort("""
SELECT parent_asin, launch_year, price, CASE WHEN price IS NULL THEN 1 ELSE 0 END AS price_missing,
       CASE WHEN reviews_90d IS NOT NULL THEN ln(1 + greatest(CAST(reviews_90d AS DOUBLE), 0)) END AS log_reviews_90d, avg_rating_90d, low_share_90d,
       CASE WHEN niche_products_before IS NOT NULL THEN ln(1 + greatest(CAST(niche_products_before AS DOUBLE), 0)) END AS log_niche_products_before,
       CASE WHEN niche_reviews_before IS NOT NULL THEN ln(1 + greatest(CAST(niche_reviews_before AS DOUBLE), 0)) END AS log_niche_reviews_before,
       niche_avg_rating_before
FROM mart_launch""")

SPLIT_SUMMARY_SQL = over_cohort("""
SELECT split, count(*) AS n, avg(CAST(settled AS DOUBLE)) AS positive_rate FROM (
  SELECT settled, CASE WHEN launch_year <= 2020 THEN 'train' WHEN launch_year = 2021 THEN 'valid'
                       WHEN launch_year = 2022 THEN 'test' END AS split
  FROM settled_label) WHERE split IS NOT NULL GROUP BY split""")

LEAKAGE_CORR_SQL = over_cohort("""
SELECT CASE WHEN count(*) >= 2 THEN corr(CAST(reviews_90d AS DOUBLE), CAST(reviews_12m - reviews_90d AS DOUBLE)) END AS corr_later,
       CASE WHEN count(*) >= 2 THEN corr(CAST(reviews_90d AS DOUBLE), CAST(reviews_12m AS DOUBLE)) END AS corr_12m,
       count(*) AS n
FROM mart_launch WHERE reviews_12m IS NOT NULL AND reviews_90d IS NOT NULL""")

AVERAGE_PRECISION_SQL = over_cohort("""
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / sum(pos) END AS average_precision,
       sum(pos) / (sum(pos) + sum(neg)) AS base_rate, CAST(sum(pos) + sum(neg) AS BIGINT) AS n
FROM test_curve""")

ROC_AUC_SQL = over_cohort("""
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS roc_auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM test_curve""")

PR_CURVE_SQL = over_cohort("""
SELECT score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN t.p > 0 THEN cum_pos / t.p END AS recall,
       CASE WHEN t.p > 0 THEN (cum_pos / (cum_pos + cum_neg)) / (t.p / (t.p + t.n)) END AS lift,
       CAST(cum_pos + cum_neg AS BIGINT) AS n_predicted
FROM test_curve, (SELECT sum(pos) AS p, sum(neg) AS n FROM test_curve) t""")

MCC_THRESHOLD_SQL = over_cohort("SELECT threshold, mcc FROM chosen")

CLASSIFIER_METRICS_SQL = over_cohort("""
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt(CAST((tp + fp) AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END AS mcc,
       brier, base_rate
FROM (
  SELECT c.threshold,
         count(*) FILTER (WHERE score >= c.threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= c.threshold AND label = 0) AS fp,
         count(*) FILTER (WHERE score < c.threshold AND label = 1) AS fn,
         count(*) FILTER (WHERE score < c.threshold AND label = 0) AS tn,
         avg((score - label) * (score - label)) AS brier, avg(CAST(label AS DOUBLE)) AS base_rate
  FROM test_set, chosen c GROUP BY c.threshold)""")

CALIBRATION_SQL = over_cohort("""
SELECT bin, avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS actual_rate, count(*) AS n FROM (
  SELECT score, label,
         greatest(1, (SELECT count(*) FROM unnest(e.edges) AS u(x) WHERE x < score))::INTEGER AS bin
  FROM test_set, (SELECT list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))
                  AS edges FROM test_set) e)
GROUP BY bin""")

SEGMENT_RATES_SQL = over_cohort("""
SELECT tier, avg(CAST(label AS DOUBLE)) AS actual_rate, avg(score) AS mean_score, count(*) AS n FROM (
  SELECT label, score, CASE WHEN reviews_90d <= 0 THEN '0' WHEN reviews_90d <= 2 THEN '1-2'
                            WHEN reviews_90d <= 9 THEN '3-9' WHEN reviews_90d <= 29 THEN '10-29' ELSE '30+' END AS tier
  FROM test_set) GROUP BY tier""")
