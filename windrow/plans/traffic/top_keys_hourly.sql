WITH {{hits}}, hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, key, count(*) AS count FROM hits GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, key)::INTEGER AS rank,
    key, count, count / sum(count) OVER (PARTITION BY hour_start) AS share
FROM hours
QUALIFY rank <= 10
