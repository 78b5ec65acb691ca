WITH {{batches}}, {{stored_positions}}, choices AS (
    SELECT shard, cursor_pos, n_logs,
        unnest(['oldest', 'newest', 'timestamp', 'checkpoint']) AS start_mode,
        unnest([
            true,
            ingest_time > TIMESTAMP '2019-05-18 03:00:00',
            ingest_time >= TIMESTAMP '2019-05-18 00:00:00',
            stored_pos IS NULL OR cursor_pos >= stored_pos
        ]) AS is_read
    FROM first_deliveries LEFT JOIN stored_positions USING (shard)
)
SELECT start_mode, shard, count(*) FILTER (is_read) AS batches,
    coalesce(sum(n_logs) FILTER (is_read), 0)::BIGINT AS logs,
    min(cursor_pos) FILTER (is_read) AS first_cursor
FROM choices
GROUP BY ALL
