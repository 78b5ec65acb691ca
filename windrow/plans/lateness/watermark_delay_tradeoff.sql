WITH {{hits}}, overdue AS (
    SELECT window_start, max(event_s) OVER (
        ORDER BY batch_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) - window_end_s AS seconds
    FROM hits
), losses AS (
    SELECT delay_seconds, (SELECT count(*) FROM hits) AS hits, count(seconds) AS late_hits,
        count(DISTINCT window_start) AS windows_affected
    FROM (SELECT unnest([0, 5, 30, 60, 120, 300, 900, 3600]) AS delay_seconds)
    LEFT JOIN overdue ON seconds >= delay_seconds
    GROUP BY delay_seconds
)
SELECT delay_seconds, hits, late_hits, late_hits / nullif(hits, 0) AS late_share, windows_affected
FROM losses
