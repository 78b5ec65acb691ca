WITH {{hits}}, minutes AS (
    SELECT window_start, key, count(*) AS n FROM hits GROUP BY ALL
)
SELECT grain, date_trunc(grain, window_start)::TIMESTAMP AS period_start, key,
    sum(n)::BIGINT AS count, count(*)::INTEGER AS active_minutes, max(n) AS peak_count,
    first(window_start ORDER BY n DESC, window_start) AS peak_minute
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL
