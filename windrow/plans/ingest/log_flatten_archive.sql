WITH {{logs}}
SELECT batch_id, group_pos, log_pos, shard, ingest_time, source_host, uri, request_time,
    coalesce(list_count(map_values(contents)), 0)::INTEGER AS n_fields
FROM logs
