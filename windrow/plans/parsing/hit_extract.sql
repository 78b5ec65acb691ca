WITH {{hits}}
SELECT batch_id, group_pos, log_pos, path, key, event_time,
    request_s IS NULL OR request_s <= 0 AS time_from_ingest, batch_min_s * 1000 AS batch_min_ms
FROM hits
