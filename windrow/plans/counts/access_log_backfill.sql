WITH {{hits}}
SELECT window_start, window_start + INTERVAL 60 SECONDS AS window_end, path, key,
    count(*) AS count, arg_min(stamp, batch_id) AS "timestamp"
FROM hits
GROUP BY ALL
