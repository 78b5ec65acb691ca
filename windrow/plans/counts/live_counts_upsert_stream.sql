WITH {{hits}}
SELECT window_start, path, key, count(*) AS count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM hits
GROUP BY ALL
