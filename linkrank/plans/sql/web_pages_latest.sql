-- Reference result: web pages latest.
WITH latest AS (
  SELECT DISTINCT ON (page_id) page_id, url, host_id, first_seen, fetched_at, http_status
  FROM web_pages ORDER BY page_id, fetched_at DESC NULLS LAST
)
SELECT * FROM latest
