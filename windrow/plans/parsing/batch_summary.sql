WITH {{logs}}, figures AS (
    SELECT batch_id, count(*) AS n, min(batch_min_s) * 1000 AS batch_min_ms,
        min(request_s) * 1000 AS true_min_ms
    FROM logs
    GROUP BY batch_id
)
SELECT batch_id, shard, coalesce(len(log_groups), 0)::INTEGER AS n_groups,
    coalesce(n, 0) AS raw_log_count, batch_min_ms, true_min_ms
FROM log_batches LEFT JOIN figures USING (batch_id)
