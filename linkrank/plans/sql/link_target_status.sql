-- What was known of each link's target when the link was found.
WITH f AS (
  SELECT DISTINCT page_id, fetched_at, http_status, coalesce(http_status >= 400, false) AS bad
  FROM web_pages WHERE fetched_at IS NOT NULL
),
l AS (
  SELECT DISTINCT link_id, dst_id AS id, found_at FROM page_links WHERE dst_id IS NOT NULL
),
last AS (
  SELECT l.*, f.fetched_at, f.http_status, f.bad
  FROM l LEFT JOIN f ON f.page_id = l.id AND f.fetched_at <= l.found_at
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY f.fetched_at DESC NULLS LAST) = 1
)
SELECT link_id, id, found_at, fetched_at, http_status,
       CASE WHEN bad THEN (
         SELECT min(g.fetched_at) FROM f g
         WHERE g.page_id = last.id AND g.fetched_at <= last.fetched_at AND NOT EXISTS (
           SELECT 1 FROM f h WHERE h.page_id = g.page_id AND NOT h.bad
             AND h.fetched_at >= g.fetched_at AND h.fetched_at <= last.fetched_at)
       ) END AS failing_since
FROM last
