-- The stored tables are taken in one cycle, within which no edit is late.
WITH {{feed_lines}}, both_feeds AS (
    SELECT false AS is_fed, user_name, byte_diff, coalesce(edit_time, received_at) AS event_time
    FROM page_edits
    UNION ALL
    SELECT true, user_name, byte_diff, edit_time FROM feed_lines WHERE outcome = 'ok'
)
SELECT time_bucket(INTERVAL 5 SECONDS, event_time) AS window_start, user_name,
    count(*) AS edits, coalesce(sum(byte_diff), 0)::BIGINT AS sum_diff
FROM both_feeds
WHERE window_start + INTERVAL 65 SECONDS <= (SELECT max(event_time) FROM both_feeds WHERE is_fed)
    AND window_start + INTERVAL 65 SECONDS
        <= (SELECT max(event_time) FROM both_feeds WHERE NOT is_fed)
GROUP BY ALL
