WITH {{batches}}, per_group AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_checkpoints)) AS consumer_group
    FROM first_deliveries
), judged AS (
    SELECT per_group.*, stored.cursor_pos IS NULL OR per_group.cursor_pos >= stored.cursor_pos AS pending
    FROM per_group LEFT JOIN consumer_checkpoints stored USING (consumer_group, shard)
)
SELECT consumer_group, shard, count(*) FILTER (pending) AS pending_batches,
    coalesce(sum(n_logs) FILTER (pending), 0)::BIGINT AS pending_logs,
    coalesce(
        (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time) FILTER (pending))) // 1000000, 0
    ) AS lag_seconds,
    coalesce((sum(n_groups) FILTER (pending) + 99) // 100, 0)::BIGINT AS catch_up_seconds
FROM judged
GROUP BY ALL
