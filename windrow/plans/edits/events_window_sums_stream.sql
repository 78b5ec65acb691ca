SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS count,
    coalesce(sum(value), 0) AS sum_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
