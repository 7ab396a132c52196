-- Reference result: prior rank fixed point totals.
WITH saved AS (SELECT DISTINCT run_id, iteration, page_id, rank FROM prior_ranks)
SELECT run_id, iteration, sum(floor(rank * 1e9))::BIGINT AS units,
       sum(floor(rank * 1e9))::BIGINT / 1e9 AS total_mass
FROM saved GROUP BY run_id, iteration
