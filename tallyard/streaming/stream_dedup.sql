SELECT DISTINCT hit_id, received_at, ts, visitor_id, hit_type, url FROM web_hits
