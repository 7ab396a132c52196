-- The first fetch of each link's target within 30 days after the link was found.
SELECT DISTINCT l.link_id, l.dst_id AS id, l.found_at, p.fetched_at, p.http_status
FROM page_links l JOIN web_pages p
  ON p.page_id = l.dst_id AND p.fetched_at > l.found_at AND p.fetched_at <= l.found_at + INTERVAL 720 HOUR
QUALIFY rank() OVER (PARTITION BY l.link_id ORDER BY p.fetched_at) = 1
