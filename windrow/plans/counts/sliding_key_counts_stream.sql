WITH {{hits}}, covering AS (
    SELECT key, window_start - to_minutes(unnest(range(5))) AS start FROM hits
)
SELECT start AS window_start, start + INTERVAL 5 MINUTES AS window_end, key, count(*) AS count
FROM covering
GROUP BY ALL
