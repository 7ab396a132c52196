-- Reference result: out-degrees per source page.
WITH e AS (
  SELECT link_id, first(src_id) AS src, first(dst_id) AS dst
  FROM page_links GROUP BY link_id
)
SELECT src AS id, count(*) AS out_degree, count(*) FILTER (WHERE dst IS NULL) AS null_links
FROM e GROUP BY src
