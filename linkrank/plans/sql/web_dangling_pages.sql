-- Reference result: web dangling pages.
WITH e AS (
  SELECT link_id, first(src_id) AS src, first(dst_id) AS dst
  FROM page_links GROUP BY link_id
),
v AS (
  SELECT id, bool_or(declared) AS declared FROM (
    SELECT page_id AS id, true AS declared FROM web_pages
    UNION ALL SELECT src, false FROM e
    UNION ALL SELECT dst, false FROM e WHERE dst IS NOT NULL
  ) GROUP BY id
),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
deg AS (
  SELECT src AS id, count(*) AS out_degree, count(*) FILTER (WHERE dst IS NULL) AS null_links
  FROM e GROUP BY src
),
vd AS MATERIALIZED (
  SELECT v.id, coalesce(deg.out_degree, 0) AS out_degree, coalesce(deg.null_links, 0) AS null_links
  FROM v LEFT JOIN deg USING (id)
)
SELECT id, CASE WHEN out_degree = 0 THEN 1.0 ELSE null_links / out_degree END AS dangling_fraction
FROM vd WHERE out_degree = 0 OR null_links > 0
