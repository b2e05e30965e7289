"""The extract checks restated as plain SQL (DuckDB dialect) over the landing
tables; the test suite compares them with the DataFrame operators.

The batch file keeps, per (batch, line), the earliest landed copy; ties are
broken with nulls first, as Spark orders a struct, and ``first`` keeps a null
value where ``arg_min`` would skip it."""

HN_EXTRACT_CHECK_SQL = """
WITH f AS (
  SELECT batch_id, line_no, first(endpoint ORDER BY landed_at, endpoint NULLS FIRST) AS endpoint
  FROM hn_landing GROUP BY batch_id, line_no
), c AS (
  SELECT batch_id,
         count(*) FILTER (WHERE endpoint IN ('topstories.json', 'beststories.json')) AS feed_count,
         count(*) FILTER (WHERE starts_with(endpoint, 'item/')) AS item_count,
         count(*) AS response_count
  FROM f GROUP BY batch_id
)
SELECT batch_id, feed_count, item_count, response_count, feed_count >= 2 AND item_count >= 1 AS passed FROM c
"""

DEVTO_EXTRACT_CHECK_SQL = """
WITH f AS (
  SELECT batch_id, line_no,
         first(endpoint ORDER BY landed_at, endpoint NULLS FIRST, source_item_id NULLS FIRST, payload NULLS FIRST) AS endpoint,
         first(source_item_id ORDER BY landed_at, endpoint NULLS FIRST, source_item_id NULLS FIRST, payload NULLS FIRST)
           AS source_item_id,
         first(payload IS NULL ORDER BY landed_at, endpoint NULLS FIRST, source_item_id NULLS FIRST, payload NULLS FIRST)
           AS no_payload
  FROM devto_landing GROUP BY batch_id, line_no
), c AS (
  SELECT batch_id,
         count(*) FILTER (WHERE endpoint IS NULL OR no_payload) AS malformed,
         count(*) FILTER (WHERE starts_with(endpoint, 'articles?per_page=50&top=7')) AS top,
         count(*) FILTER (WHERE starts_with(endpoint, 'articles?tag=')) AS tags,
         count(*) FILTER (WHERE starts_with(endpoint, 'articles/latest')) AS latest,
         count(*) FILTER (WHERE starts_with(endpoint, 'articles/') AND source_item_id IS NOT NULL) AS details
  FROM f GROUP BY batch_id
)
SELECT batch_id, malformed, top, tags, latest, details,
       CASE WHEN malformed > 0 THEN 'malformed' WHEN top <> 1 THEN 'top' WHEN tags <> 8 THEN 'tags'
            WHEN latest < 5 THEN 'latest' WHEN details < 500 THEN 'details' END AS failure,
       NOT (malformed > 0 OR top <> 1 OR tags <> 8 OR latest < 5 OR details < 500) AS passed
FROM c
"""
