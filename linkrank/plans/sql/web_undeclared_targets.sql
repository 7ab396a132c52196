-- Reference result: web undeclared targets.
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
)
SELECT v.id,
  (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_links,
  (SELECT count(*) FROM e WHERE e.src = v.id) AS out_links
FROM v WHERE NOT v.declared
