WITH {{hits}}, {{batches}}, both_runs AS (
    SELECT window_start, path, key, count(*) AS first_count, count(*) FILTER (
        window_start >= TIMESTAMP '2019-05-18' AND ingest_time >= TIMESTAMP '2019-05-18'
        AND batch_id IN (SELECT batch_id FROM first_deliveries)
    ) AS replay_count
    FROM hits
    GROUP BY window_start, path, key
)
SELECT window_start, path, key, if(replay_count > 0, replay_count, first_count) AS count,
    if(replay_count > 0, 'replay', 'first') AS origin
FROM both_runs
