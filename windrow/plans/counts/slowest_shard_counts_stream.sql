-- A step is the arrival of a batch or a hit. Each step is joined with every shard's latest state.
WITH {{hits}}, steps AS (
    SELECT *, row_number() OVER so_far AS step, max(ingest_time) OVER so_far AS clock,
        max(offer_s) OVER (PARTITION BY shard ORDER BY batch_id, group_pos, log_pos) AS shard_mark_s
    FROM (
        SELECT batch_id, -1 AS group_pos, -1 AS log_pos, shard, ingest_time FROM log_batches
        UNION ALL BY NAME
        SELECT batch_id, group_pos, log_pos, shard, offer_s, window_start, window_end_s, path, key,
            stamp
        FROM hits
    )
    WINDOW so_far AS (ORDER BY batch_id, group_pos, log_pos)
), least_marks AS (
    SELECT now.step, if(count(*) = count(latest.shard_mark_s), min(latest.shard_mark_s), NULL) AS least_s
    FROM (SELECT step, clock, shards.shard FROM steps, (SELECT DISTINCT shard FROM steps) shards) now
    ASOF JOIN steps latest ON now.shard = latest.shard AND now.step >= latest.step
    WHERE now.clock <= latest.clock + INTERVAL 600 SECONDS
    GROUP BY now.step
), met AS (
    SELECT *, max(least_s) OVER () AS final_s,
        max(least_s) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met_s
    FROM steps JOIN least_marks USING (step)
)
SELECT window_start, path, key, count(*) AS count, arg_min(stamp, step) AS "timestamp"
FROM met
WHERE window_end_s <= final_s AND (met_s IS NULL OR window_end_s > met_s)
GROUP BY ALL
