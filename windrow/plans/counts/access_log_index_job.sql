WITH {{watermarked_hits}}, closed AS (
    SELECT window_start, path, key, count(*) AS count, arg_min(stamp, batch_id) AS "timestamp"
    FROM watermarked_hits
    WHERE NOT late AND window_end_s <= (SELECT max(offer_s) FROM hits)
    GROUP BY ALL
)
SELECT *, json_object(
    'path', path, 'count', count::VARCHAR, 'key', key::VARCHAR, 'timestamp', "timestamp"::VARCHAR
)::VARCHAR AS document
FROM closed
