-- Reference result: in-link and distinct-source counts per linked-to page.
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
i AS (
  SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS in_sources
  FROM e WHERE dst IS NOT NULL GROUP BY dst
)
SELECT id, in_links, in_sources FROM i
