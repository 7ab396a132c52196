-- Reference result: web graph edges.
WITH e AS (
  SELECT link_id, first(src_id) AS src, first(dst_id) AS dst
  FROM page_links GROUP BY link_id
)
SELECT link_id, src, dst FROM e
