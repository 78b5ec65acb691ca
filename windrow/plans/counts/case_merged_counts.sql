WITH {{hits}}, per_spelling AS (
    SELECT window_start, key, path, count(*) AS n FROM hits GROUP BY ALL
)
SELECT window_start, key, sum(n)::BIGINT AS count, count(*)::INTEGER AS spellings,
    first(path ORDER BY n DESC, path) AS top_spelling
FROM per_spelling
GROUP BY ALL
