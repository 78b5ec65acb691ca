-- Every batch with its size, and the first delivery of each position.
batches AS (
    SELECT batch_id, shard, cursor_pos, ingest_time, coalesce(len(log_groups), 0) AS n_groups,
        coalesce(list_sum(list_transform(log_groups, lambda g: len(g.logs))), 0)::BIGINT AS n_logs
    FROM log_batches
), first_deliveries AS (
    SELECT * FROM batches QUALIFY batch_id = min(batch_id) OVER (PARTITION BY shard, cursor_pos)
)
