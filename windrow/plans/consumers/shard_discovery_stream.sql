SELECT shard,
    CASE WHEN shard_state IS NULL THEN 'unlisted'
        WHEN count(batch_id) = 0 THEN 'idle'
        ELSE 'active' END AS presence,
    shard_state, count(batch_id) AS batches, min(batch_id) AS first_batch_id,
    min(ingest_time) AS first_ingest_time, max(ingest_time) AS last_ingest_time
FROM log_batches FULL JOIN log_shards USING (shard)
GROUP BY shard, shard_state
