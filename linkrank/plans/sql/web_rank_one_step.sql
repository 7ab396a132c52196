-- Reference result: web rank one step.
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
r0 AS MATERIALIZED (
  SELECT id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v
),
d1 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r0 x JOIN vd USING (id)) AS dm),
r1 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d1.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d1
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r0 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
)
SELECT id, rank FROM r1
