WITH {{hits}}, pauses AS (
    SELECT client_ip, event_time, key,
        event_s - lag(event_s) OVER (PARTITION BY client_ip ORDER BY event_s) AS pause
    FROM hits
    WHERE client_ip IS NOT NULL
), numbered AS (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY client_ip ORDER BY event_time) AS visit
    FROM pauses
)
SELECT client_ip, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS hits, count(DISTINCT key) AS distinct_keys
FROM numbered
GROUP BY client_ip, visit
