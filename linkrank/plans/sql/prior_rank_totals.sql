-- Reference result: prior rank totals.
WITH saved AS (SELECT DISTINCT run_id, iteration, page_id, rank FROM prior_ranks)
SELECT run_id, iteration, count(*) AS pages, sum(rank) AS total_mass FROM saved GROUP BY run_id, iteration
