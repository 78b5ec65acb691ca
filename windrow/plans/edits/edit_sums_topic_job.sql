SELECT time_bucket(INTERVAL 5 SECONDS, received_at) AS window_start, user_name,
    coalesce(sum(byte_diff), 0)::BIGINT AS sum_diff,
    '(' || coalesce(user_name, 'null') || ',' || sum_diff || ')' AS line
FROM page_edits
GROUP BY window_start, user_name
