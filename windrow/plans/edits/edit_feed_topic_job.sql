WITH {{feed_lines}}
SELECT time_bucket(INTERVAL 5 SECONDS, received_at) AS window_start, name AS user_name,
    count(*) AS edits, sum(diff)::BIGINT AS sum_diff, '(' || name || ',' || sum_diff || ')' AS line
FROM judged_lines JOIN edit_feed USING (line_id)
WHERE outcome IN ('ok', 'bad_time')
GROUP BY window_start, name
