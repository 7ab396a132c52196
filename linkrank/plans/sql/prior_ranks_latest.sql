-- Reference result: prior ranks latest.
WITH saved AS (SELECT DISTINCT run_id, iteration, page_id, rank, saved_at FROM prior_ranks),
top_it AS (SELECT run_id, max(iteration) AS iteration FROM saved GROUP BY run_id),
prior_latest AS (
  SELECT DISTINCT ON (s.run_id, s.page_id) s.run_id, s.page_id, s.iteration, s.rank, s.saved_at
  FROM saved s JOIN top_it USING (run_id, iteration)
)
SELECT run_id, page_id, iteration, rank, saved_at FROM prior_latest
