WITH {{batches}}, numbered AS (
    SELECT batches.*, row_number() OVER deliveries AS delivery,
        log_groups IS DISTINCT FROM first(log_groups) OVER deliveries AS changed
    FROM batches JOIN log_batches USING (batch_id, shard, cursor_pos)
    WINDOW deliveries AS (PARTITION BY shard, cursor_pos ORDER BY batch_id)
)
SELECT shard, count(*) AS batches, count(*) FILTER (delivery > 1) AS repeated_batches,
    sum(n_logs)::BIGINT AS logs, sum(if(delivery > 1, n_logs, 0))::BIGINT AS repeated_logs,
    max(delivery) AS most_deliveries,
    count(DISTINCT cursor_pos) FILTER (changed) AS changed_positions
FROM numbered
GROUP BY shard
