-- Reference result: stale prior ranks.
WITH saved AS (SELECT DISTINCT run_id, iteration, page_id, rank, saved_at FROM prior_ranks),
top_it AS (SELECT run_id, max(iteration) AS iteration FROM saved GROUP BY run_id),
prior_latest AS (
  SELECT DISTINCT ON (s.run_id, s.page_id) s.run_id, s.page_id, s.iteration, s.rank, s.saved_at
  FROM saved s JOIN top_it USING (run_id, iteration)
),
e AS (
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
marked AS (
  SELECT p.run_id, p.rank, v.id IS NULL AS stale FROM prior_latest p LEFT JOIN v ON v.id = p.page_id
)
SELECT run_id, count(*) FILTER (WHERE stale) AS stale_pages,
       coalesce(sum(rank) FILTER (WHERE stale), 0.0) AS stale_mass,
       coalesce(sum(rank) FILTER (WHERE NOT stale), 0.0) AS kept_mass
FROM marked GROUP BY run_id HAVING count(*) FILTER (WHERE stale) > 0
