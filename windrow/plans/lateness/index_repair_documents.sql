WITH {{watermarked_hits}}, short AS (
    SELECT window_start, path, key, count(*) FILTER (NOT late) AS published_count,
        count(*) AS count, arg_min(stamp, batch_id) AS "timestamp"
    FROM watermarked_hits
    GROUP BY window_start, path, key
    HAVING bool_or(late)
)
SELECT *, json_object(
    'path', path, 'count', count::VARCHAR, 'key', key::VARCHAR, 'timestamp', "timestamp"::VARCHAR
)::VARCHAR AS document, concat_ws(':', epoch(window_start)::BIGINT, key, path) AS doc_id
FROM short
