-- Reference result: host graph rank.
WITH latest AS (
  SELECT DISTINCT ON (page_id) page_id, url, host_id, first_seen, fetched_at, http_status
  FROM web_pages ORDER BY page_id, fetched_at DESC NULLS LAST
),
page_host AS (
  SELECT latest.page_id AS id, lower(web_hosts.host_name) AS host
  FROM latest JOIN web_hosts ON web_hosts.host_id = latest.host_id
),
le AS (SELECT link_id, first(src_id) AS src, first(dst_id) AS dst FROM page_links GROUP BY link_id),
e AS (
  SELECT hs.host AS src, hd.host AS dst
  FROM le JOIN page_host hs ON hs.id = le.src LEFT JOIN page_host hd ON hd.id = le.dst
),
v AS (SELECT DISTINCT host AS id FROM page_host),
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
),
d2 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r1 x JOIN vd USING (id)) AS dm),
r2 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d2.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d2
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r1 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d3 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r2 x JOIN vd USING (id)) AS dm),
r3 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d3.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d3
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r2 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d4 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r3 x JOIN vd USING (id)) AS dm),
r4 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d4.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d4
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r3 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d5 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r4 x JOIN vd USING (id)) AS dm),
r5 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d5.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d5
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r4 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d6 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r5 x JOIN vd USING (id)) AS dm),
r6 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d6.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d6
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r5 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d7 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r6 x JOIN vd USING (id)) AS dm),
r7 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d7.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d7
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r6 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d8 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r7 x JOIN vd USING (id)) AS dm),
r8 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d8.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d8
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r7 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d9 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r8 x JOIN vd USING (id)) AS dm),
r9 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d9.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d9
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r8 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
),
d10 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN x.rank ELSE x.rank / vd.out_degree * vd.null_links END), 0) FROM r9 x JOIN vd USING (id)) AS dm),
r10 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d10.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d10
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r9 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
)
SELECT id AS host, rank FROM r10
