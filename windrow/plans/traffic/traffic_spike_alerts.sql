WITH {{hits}}, busy AS (
    SELECT window_start, key, count(*) AS count FROM hits GROUP BY ALL HAVING count(*) >= 10
)
SELECT busy.window_start, busy.key, busy.count, count(hits.key) AS previous_hits
FROM busy
LEFT JOIN hits ON hits.key = busy.key
    AND event_time >= busy.window_start - INTERVAL 30 MINUTES AND event_time < busy.window_start
GROUP BY ALL
HAVING 6 * busy.count > previous_hits
