WITH {{batches}}
SELECT shard, date_trunc('hour', ingest_time) AS hour_start, count(*) AS batches,
    sum(n_groups)::BIGINT AS n_groups, sum(n_logs)::BIGINT AS logs, max(cursor_pos) AS last_cursor
FROM batches
GROUP BY ALL
