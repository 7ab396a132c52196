-- Reference result: the edge table with discovery time, one row per link.
SELECT link_id, first(src_id) AS src, first(dst_id) AS dst, first(found_at) AS found_at
FROM page_links GROUP BY link_id
