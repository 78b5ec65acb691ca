-- The stored table is taken in one cycle, within which no edit is late.
WITH timed AS (
    SELECT *, coalesce(edit_time, received_at) AS event_time,
        time_bucket(INTERVAL 5 SECONDS, event_time) AS window_start
    FROM page_edits
)
SELECT window_start, user_name, count(*) AS edits, coalesce(sum(byte_diff), 0)::BIGINT AS sum_diff
FROM timed
WHERE window_start + INTERVAL 5 SECONDS <= (SELECT max(event_time) - INTERVAL 60 SECONDS FROM timed)
GROUP BY ALL
