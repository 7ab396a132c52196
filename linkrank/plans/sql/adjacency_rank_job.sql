-- Reference result: adjacency rank job.
WITH tok AS (
  SELECT line_id, record FROM (
    SELECT line_id, unnest(regexp_split_to_array(regexp_replace(value, ', +', ',', 'g'), '[ \t]+')) AS record
    FROM adjacency_text
  ) WHERE record <> ''
),
fld AS (
  SELECT line_id, record, string_split(replace(replace(record, '[', ''), ']', ''), ',') AS f FROM tok
),
cls AS (
  SELECT line_id, record, f, len(f) AS nf, f[1] AS first_f, f[len(f)] AS last_f,
         CASE WHEN len(f) > 2 THEN f[2:len(f) - 1] ELSE []::VARCHAR[] END AS mid
  FROM fld
),
chk AS (
  SELECT *, CASE
    WHEN length(record) - length(replace(record, '[', '')) <> length(record) - length(replace(record, ']', ''))
      THEN 'unbalanced_brackets'
    WHEN nf < 2 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(first_f, '[+-]?[0-9]+') AND TRY_CAST(first_f AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN len(list_filter(mid, lambda x: NOT (x IN ('', 'null')
         OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))) > 0 THEN 'bad_link'
    WHEN NOT regexp_full_match(last_f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_rank'
  END AS reason
  FROM cls
),
rec AS (
  SELECT DISTINCT TRY_CAST(first_f AS BIGINT) AS id,
         list_transform(list_filter(mid, lambda x: x NOT IN ('', 'null')),
                        lambda x: CASE WHEN TRY_CAST(x AS BIGINT) = 0 THEN NULL ELSE TRY_CAST(x AS BIGINT) END) AS out_links,
         TRY_CAST(last_f AS DOUBLE) AS rank
  FROM chk WHERE reason IS NULL
),
e AS (
  SELECT id AS src, unnest(CASE WHEN len(out_links) > 0 THEN out_links ELSE [NULL]::BIGINT[] END) AS dst FROM rec
),
v AS (SELECT DISTINCT id FROM (SELECT id FROM rec UNION ALL SELECT dst FROM e WHERE dst IS NOT NULL)),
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
  SELECT v.id, coalesce(rec.rank, 0.0) AS rank FROM v LEFT JOIN rec USING (id)
),
d1 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN floor(x.rank * 1e9) ELSE vd.null_links * floor(x.rank / vd.out_degree * 1e9) END), 0) / 1e9 FROM r0 x JOIN vd USING (id)) AS dm),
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
d2 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN floor(x.rank * 1e9) ELSE vd.null_links * floor(x.rank / vd.out_degree * 1e9) END), 0) / 1e9 FROM r1 x JOIN vd USING (id)) AS dm),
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
d3 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN floor(x.rank * 1e9) ELSE vd.null_links * floor(x.rank / vd.out_degree * 1e9) END), 0) / 1e9 FROM r2 x JOIN vd USING (id)) AS dm),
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
d4 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN floor(x.rank * 1e9) ELSE vd.null_links * floor(x.rank / vd.out_degree * 1e9) END), 0) / 1e9 FROM r3 x JOIN vd USING (id)) AS dm),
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
d5 AS MATERIALIZED (SELECT (SELECT coalesce(sum(CASE WHEN vd.out_degree = 0 THEN floor(x.rank * 1e9) ELSE vd.null_links * floor(x.rank / vd.out_degree * 1e9) END), 0) / 1e9 FROM r4 x JOIN vd USING (id)) AS dm),
r5 AS MATERIALIZED (
  SELECT vd.id,
         (1 - 0.85::DOUBLE) / n.n + 0.85::DOUBLE * coalesce(i.inflow, 0) + 0.85::DOUBLE * d5.dm / n.n AS rank
  FROM vd CROSS JOIN n CROSS JOIN d5
  LEFT JOIN (
    SELECT e.dst AS id, sum(x.rank / s.out_degree) AS inflow
    FROM e JOIN r4 x ON e.src = x.id JOIN vd s ON s.id = e.src
    WHERE e.dst IS NOT NULL GROUP BY e.dst
  ) i USING (id)
)
SELECT v.id, coalesce(rec.out_links, []::BIGINT[]) AS out_links, r5.rank
FROM v LEFT JOIN rec USING (id) JOIN r5 USING (id)
