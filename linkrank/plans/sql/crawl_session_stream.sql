-- Runs of one host's fetches with at most an hour between them.
WITH f AS (SELECT DISTINCT page_id, fetched_at, http_status, host_id FROM web_pages WHERE fetched_at IS NOT NULL),
h AS (
  SELECT lower(host_name) AS host, fetched_at, coalesce(http_status >= 400, false) AS bad FROM f JOIN web_hosts USING (host_id)
),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY fetched_at RANGE UNBOUNDED PRECEDING) AS number FROM (
    SELECT *, CASE WHEN fetched_at <= lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) + INTERVAL 1 HOUR
      THEN 0 ELSE 1 END AS opens FROM h)
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches, count(*) FILTER (WHERE bad) AS failed
FROM s GROUP BY host, number
