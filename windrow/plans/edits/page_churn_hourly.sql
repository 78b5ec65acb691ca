WITH {{first_receipts}}
SELECT date_trunc('hour', event_time) AS hour_start, title, count(*) AS edits,
    count(DISTINCT user_name) AS editors,
    coalesce(sum(diff) FILTER (diff > 0), 0)::BIGINT AS bytes_added,
    coalesce(-sum(diff) FILTER (diff < 0), 0)::BIGINT AS bytes_removed,
    coalesce(sum(diff), 0)::BIGINT AS sum_diff
FROM first_receipts
GROUP BY ALL
