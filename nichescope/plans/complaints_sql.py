r"""Reference SQL (DuckDB dialect) of the complaint-mining tables, built on
the warehouse SQL CTEs.

DuckDB's regular expressions have no look-behind, so a whole-phrase match is
tested on the pieces of the text between occurrences of the phrase.
"""

from nichescope.plans.warehouse_sql import over_warehouse

FOCUS = "Floating Shelves"

COMPLAINT_CTES = r"""
, fct_text AS (
  SELECT *, regexp_replace(text, '<[^>]+>', ' ', 'g') AS clean_text, CAST(year(review_date) AS INTEGER) AS review_year
  FROM fct_review WHERE text IS NOT NULL AND length(text) >= 40
),
low_counts AS (SELECT niche, count(*) AS n_low FROM fct_text WHERE rating <= 2 GROUP BY niche),
top_low AS (
  SELECT CAST(row_number() OVER (ORDER BY prio, n_low DESC, niche) AS INTEGER) AS position, niche, n_low FROM (
    SELECT niche, min(prio) AS prio, max(n_low) AS n_low FROM (
      SELECT niche, 0 AS prio, n_low FROM low_counts WHERE niche = 'Floating Shelves'
      UNION ALL
      SELECT niche, 1 AS prio, n_low FROM (SELECT * FROM low_counts ORDER BY n_low DESC, niche LIMIT 6))
    GROUP BY niche)
),
low_reviews AS (
  SELECT parent_asin, user_id, text, niche, rating, review_date, review_year, helpful_vote, review_title, clean_text
  FROM fct_text WHERE rating <= 2 AND niche IN (SELECT niche FROM top_low)
),
focus_reviews AS (
  SELECT parent_asin, user_id, text, rating, review_date, review_year, helpful_vote, review_title, clean_text
  FROM fct_text WHERE niche = 'Floating Shelves'
),
tag_input AS (
  SELECT DISTINCT parent_asin, user_id, text, rating, review_title, clean_text FROM (
    SELECT parent_asin, user_id, text, rating, review_title, clean_text FROM low_reviews
    UNION ALL
    SELECT parent_asin, user_id, text, rating, review_title, clean_text FROM focus_reviews)
),
review_tags AS (
  -- A phrase occurrence is a whole-word match when the text on each side of
  -- it is empty (text start or end) or ends/starts with a character that is
  -- not a letter, digit or underscore; splitting the blob on the phrase
  -- yields the text between occurrences.
  SELECT DISTINCT parent_asin, user_id, text, aspect FROM (
    SELECT t.parent_asin, t.user_id, t.text, p.aspect, p.phrase,
           string_split(lower(coalesce(t.review_title, '') || '. ' || t.clean_text), p.phrase) AS parts
    FROM tag_input t, aspect_phrases p)
  WHERE len(list_filter(range(1, len(parts)), lambda k:
          (CASE WHEN parts[k] = '' THEN k = 1 OR NOT regexp_matches(right(phrase, 1), '[\pL\pN_]')
                ELSE NOT regexp_matches(right(parts[k], 1), '[\pL\pN_]') END)
          AND (CASE WHEN parts[k + 1] = '' THEN k + 1 = len(parts) OR NOT regexp_matches(left(phrase, 1), '[\pL\pN_]')
                    ELSE NOT regexp_matches(left(parts[k + 1], 1), '[\pL\pN_]') END))) > 0
),
aspects AS (SELECT DISTINCT aspect FROM aspect_phrases),
aspect_tag AS (
  SELECT t.parent_asin, t.user_id, t.text, t.rating,
         coalesce(list_sort(list(r.aspect) FILTER (WHERE r.aspect IS NOT NULL)), []::VARCHAR[]) AS aspects
  FROM tag_input t LEFT JOIN review_tags r
    ON r.parent_asin IS NOT DISTINCT FROM t.parent_asin AND r.user_id IS NOT DISTINCT FROM t.user_id
   AND r.text = t.text
  GROUP BY t.parent_asin, t.user_id, t.text, t.rating
),
low_pairs AS (
  SELECT l.niche, a.aspect, r.aspect IS NOT NULL AS tagged
  FROM low_reviews l CROSS JOIN aspects a
  LEFT JOIN review_tags r ON r.aspect = a.aspect AND r.parent_asin IS NOT DISTINCT FROM l.parent_asin
   AND r.user_id IS NOT DISTINCT FROM l.user_id AND r.text = l.text
),
focus_pairs AS (
  SELECT f.*, a.aspect, r.aspect IS NOT NULL AS tagged
  FROM focus_reviews f CROSS JOIN aspects a
  LEFT JOIN review_tags r ON r.aspect = a.aspect AND r.parent_asin IS NOT DISTINCT FROM f.parent_asin
   AND r.user_id IS NOT DISTINCT FROM f.user_id AND r.text = f.text
),
aspect_prevalence AS (
  SELECT niche, aspect, avg(CASE WHEN tagged THEN 1.0 ELSE 0.0 END) AS prevalence, count(*) AS n_reviews,
         niche = 'Floating Shelves' AS is_focus
  FROM low_pairs GROUP BY niche, aspect
),
lift_counts AS (
  SELECT aspect, count(*) FILTER (WHERE rating <= 2) AS n_low, count(*) FILTER (WHERE rating >= 4) AS n_high,
         count(*) FILTER (WHERE rating <= 2 AND tagged) AS k_low, count(*) FILTER (WHERE rating >= 4 AND tagged) AS k_high,
         count(*) FILTER (WHERE tagged) AS n_mentions, avg(rating) FILTER (WHERE tagged) AS mean_rating_mentioning
  FROM focus_pairs GROUP BY aspect
),
aspect_lift AS (
  SELECT aspect, n_low, n_high, low_prev, high_prev,
         CASE WHEN high_prev > 0 THEN low_prev / high_prev END AS lift, n_mentions, mean_rating_mentioning,
         CASE WHEN n_low > 0 THEN greatest(0.0, (low_prev + 1.96 * 1.96 / (2 * n_low)) / (1 + 1.96 * 1.96 / n_low)
              - 1.96 * sqrt(low_prev * (1 - low_prev) / n_low + 1.96 * 1.96 / (4.0 * n_low * n_low)) / (1 + 1.96 * 1.96 / n_low))
              ELSE 0.0 END AS wilson_lo,
         CASE WHEN n_low > 0 THEN least(1.0, (low_prev + 1.96 * 1.96 / (2 * n_low)) / (1 + 1.96 * 1.96 / n_low)
              + 1.96 * sqrt(low_prev * (1 - low_prev) / n_low + 1.96 * 1.96 / (4.0 * n_low * n_low)) / (1 + 1.96 * 1.96 / n_low))
              ELSE 0.0 END AS wilson_hi
  FROM (SELECT *, CASE WHEN n_low > 0 THEN k_low / n_low::DOUBLE ELSE 0.0 END AS low_prev,
               CASE WHEN n_high > 0 THEN k_high / n_high::DOUBLE ELSE 0.0 END AS high_prev FROM lift_counts)
)
"""


def over_complaints(select: str) -> str:
    return over_warehouse(COMPLAINT_CTES + select)


TOP_LOW_NICHES_SQL = over_complaints("SELECT * FROM top_low")
LOW_REVIEWS_SQL = over_complaints("SELECT * FROM low_reviews")
FOCUS_REVIEWS_SQL = over_complaints("SELECT * FROM focus_reviews")
ASPECT_TAG_SQL = over_complaints("SELECT * FROM aspect_tag")
ASPECT_PREVALENCE_SQL = over_complaints("SELECT * FROM aspect_prevalence")
ASPECT_LIFT_SQL = over_complaints("SELECT * FROM aspect_lift")
COMPLAINT_MINING_SQL = ASPECT_LIFT_SQL

ASPECT_TREND_SQL = over_complaints("""
SELECT review_year, aspect, avg(CASE WHEN tagged THEN 1.0 ELSE 0.0 END) AS prevalence, count(*) AS n_reviews
FROM focus_pairs WHERE rating <= 2 GROUP BY review_year, aspect HAVING count(*) >= 50""")

ASPECT_RANK_SQL = over_complaints("""
SELECT position, aspect, prevalence, position = 1 AS is_top FROM (
  SELECT CAST(row_number() OVER (ORDER BY prevalence DESC, aspect) AS INTEGER) AS position, aspect, prevalence
  FROM aspect_prevalence WHERE niche = 'Floating Shelves') WHERE position <= 4""")

ASPECT_PRIORITY_SQL = over_complaints("""
SELECT aspect, low_prev AS x, lift AS y, low_prev >= (SELECT median(low_prev) FROM aspect_lift) AS x_high,
       coalesce(lift >= (SELECT median(lift) FROM aspect_lift WHERE lift IS NOT NULL), false) AS y_high,
       CASE WHEN mean_rating_mentioning IS NOT NULL THEN greatest(5.2 - mean_rating_mentioning, 0.3) END AS severity
FROM aspect_lift""")

ASPECT_EXAMPLES_SQL = over_complaints("""
SELECT aspect, position, parent_asin, user_id, helpful_vote, rating, snippet FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY aspect ORDER BY coalesce(helpful_vote, 0) DESC, parent_asin, user_id)
                 AS INTEGER) AS position,
         substr(trim(regexp_replace(clean_text, '\\s+', ' ', 'g')), 1, 200) AS snippet
  FROM (
    SELECT *, row_number() OVER (PARTITION BY aspect, lower(substr(clean_text, 1, 80))
                                 ORDER BY coalesce(helpful_vote, 0) DESC, parent_asin, user_id) AS rn
    FROM focus_pairs WHERE rating <= 2 AND tagged) WHERE rn = 1)
WHERE position <= 3""")

EDA_FOCUS_LOW_SQL = over_complaints("""
SELECT position, parent_asin, helpful_vote, rating, review_date, (SELECT count(*) FROM focus_reviews WHERE rating <= 2) AS n_low
FROM (SELECT CAST(row_number() OVER (ORDER BY helpful_vote DESC NULLS LAST, parent_asin, user_id) AS INTEGER) AS position, *
      FROM focus_reviews WHERE rating <= 2) WHERE position <= 4""")
