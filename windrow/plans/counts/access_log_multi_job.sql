WITH {{hits}}
SELECT job_id, window_start, path, number AS key, count(*) AS count
FROM judged
JOIN parameters USING (uri)
JOIN job_args ON lower(path) = lower(path_arg) AND name = coalesce(key_arg, 'id')
WHERE is_first AND number IS NOT NULL AND event_s IS NOT NULL
GROUP BY ALL
