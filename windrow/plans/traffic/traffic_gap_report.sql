WITH {{hits}}, neighbours AS (
    SELECT lag(window_start) OVER (ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
        window_start AS gap_end,
        lag(count(*)) OVER (ORDER BY window_start) AS hits_before, count(*) AS hits_after
    FROM hits
    GROUP BY window_start
)
SELECT gap_start, gap_end, date_diff('minute', gap_start, gap_end) AS minutes, hits_before, hits_after
FROM neighbours
WHERE minutes >= 2
