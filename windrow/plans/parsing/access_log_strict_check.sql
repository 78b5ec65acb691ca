WITH {{hits}}, {{batches}}, stops AS (
    SELECT shard, count(DISTINCT batch_id) AS n, min(batch_id) AS first_fatal_batch_id
    FROM judged
    WHERE verdict IN ('bad_uri', 'bad_key', 'bad_time')
        OR (log_pos = 0 AND request_time IS NOT NULL AND request_s IS NULL)
    GROUP BY shard
)
SELECT shard, count(*) AS batches, coalesce(n, 0) AS fatal_batches, first_fatal_batch_id,
    coalesce(sum(n_logs) FILTER (n IS NULL OR batch_id < first_fatal_batch_id), 0)::BIGINT AS logs_before
FROM batches LEFT JOIN stops USING (shard)
GROUP BY shard, n, first_fatal_batch_id
