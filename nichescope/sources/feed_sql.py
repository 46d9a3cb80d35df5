"""Reference SQL (DuckDB dialect) of the tolerant feed scan.

Reads the view ``feed_lines``.  A line counts when, trimmed, it starts with
'{' and is valid JSON; each review field is extracted as text and cast on
its own, NULL when it does not read as the column type.
"""

FEED_PARSED_CTE = r"""
feed_body AS (
  SELECT file_name, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS body FROM feed_lines
),
feed_parsed AS (
  SELECT file_name, line_no,
         json_extract_string(body, '$.parent_asin') AS parent_asin,
         json_extract_string(body, '$.asin') AS asin,
         TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT) AS "timestamp",
         TRY_CAST(json_extract_string(body, '$.rating') AS DOUBLE) AS rating,
         TRY_CAST(json_extract_string(body, '$.verified_purchase') AS BOOLEAN) AS verified_purchase,
         json_extract_string(body, '$.title') AS title,
         json_extract_string(body, '$.text') AS text,
         TRY_CAST(json_extract_string(body, '$.helpful_vote') AS BIGINT) AS helpful_vote,
         json_extract_string(body, '$.user_id') AS user_id
  FROM feed_body
  WHERE starts_with(body, '{') AND json_valid(body)
)
"""

JSONL_SCAN_SQL = f"WITH {FEED_PARSED_CTE} SELECT * FROM feed_parsed"

# Slim rows of the parsed feed: the date rule and period filter of the
# review ingest, keyed by the feed line.
FEED_SLIM_SQL = f"""
WITH {FEED_PARSED_CTE},
dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((CASE WHEN "timestamp" > 10000000000000 THEN "timestamp" // 1000
                                                  ELSE "timestamp" END) / 86400000) AS INTEGER) AS day
  FROM feed_parsed
)
SELECT file_name, line_no, parent_asin, asin, "timestamp" AS timestamp_ms, strftime(day, '%Y-%m-%d') AS date,
       rating, coalesce(verified_purchase, false) AS verified_purchase, user_id
FROM dated WHERE day BETWEEN DATE '2015-01-01' AND DATE '2023-09-30'
"""
