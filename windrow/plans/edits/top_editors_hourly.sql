WITH {{first_receipts}}, hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, user_name, count(*) AS edits,
        coalesce(sum(abs(diff)), 0)::BIGINT AS bytes_changed, coalesce(sum(diff), 0)::BIGINT AS sum_diff
    FROM first_receipts
    WHERE user_name IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY bytes_changed DESC, user_name)::INTEGER AS rank,
    user_name, edits, bytes_changed, sum_diff
FROM hours
QUALIFY rank <= 10
