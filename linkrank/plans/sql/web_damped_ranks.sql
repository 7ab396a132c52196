-- Reference result: web damped ranks.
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
),
r AS (SELECT id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v),
sh AS (
  SELECT e.link_id, e.src, e.dst, r.rank / vd.out_degree AS share
  FROM e JOIN r ON r.id = e.src JOIN vd ON vd.id = e.src
),
inflow AS (SELECT dst AS id, sum(share) AS inflow FROM sh WHERE dst IS NOT NULL GROUP BY dst),
all_in AS (SELECT v.id, coalesce(inflow.inflow, 0.0) AS inflow FROM v LEFT JOIN inflow USING (id))
SELECT id, (1 - 0.85::DOUBLE) / (SELECT n FROM n) + 0.85::DOUBLE * inflow AS rank FROM all_in
