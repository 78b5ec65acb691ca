WITH {{hits}}, {{stored_positions}}
SELECT window_start, path, key, count(*) AS count, arg_min(stamp, batch_id) AS "timestamp"
FROM hits LEFT JOIN stored_positions USING (shard)
WHERE stored_pos IS NULL OR cursor_pos >= stored_pos
GROUP BY ALL
