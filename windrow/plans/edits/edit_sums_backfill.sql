WITH {{first_receipts}}
SELECT time_bucket(INTERVAL 5 SECONDS, event_time) AS window_start,
    window_start + INTERVAL 5 SECONDS AS window_end, user_name,
    count(*) AS edits, coalesce(sum(diff), 0)::BIGINT AS sum_diff
FROM first_receipts
GROUP BY window_start, user_name
