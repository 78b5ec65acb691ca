WITH {{stored_positions}}, cursors AS (
    SELECT shard, coalesce(
        min(cursor_pos) FILTER (ingest_time >= TIMESTAMP '2019-05-18'), max(cursor_pos) + 1
    ) AS time_cursor
    FROM log_batches
    GROUP BY shard
), decided AS (
    SELECT shard, stored_pos AS old_cursor, time_cursor,
        shard = min(shard) OVER () AND time_cursor IS NOT NULL AS was_reset
    FROM log_shards LEFT JOIN stored_positions USING (shard) LEFT JOIN cursors USING (shard)
)
SELECT *, if(was_reset, time_cursor, old_cursor) AS new_cursor FROM decided
