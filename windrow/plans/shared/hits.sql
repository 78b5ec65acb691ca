-- Every log with its verdict for the default path and parameter, and the hits among them.
{{logs}}, uris AS (SELECT uri FROM logs),
{{uri_parts}}, judged AS (
    SELECT logs.*, path, id.name IS NOT NULL AS has_id, id.value AS id_value, id.number AS key,
        contents['client_ip'] AS client_ip, make_timestamp(event_s * 1000000) AS event_time,
        date_trunc('minute', event_time) AS window_start,
        epoch(window_start)::BIGINT + 60 AS window_end_s,
        CASE WHEN path IS NULL THEN 'bad_uri'
            WHEN lower(path) <> '/analysis/path' THEN 'other_path'
            WHEN id.name IS NULL THEN 'no_key'
            WHEN id.number IS NULL THEN 'bad_key'
            WHEN event_s IS NULL THEN 'bad_time'
            ELSE 'hit' END AS verdict
    FROM logs
    LEFT JOIN paths USING (uri)
    LEFT JOIN (SELECT * FROM parameters WHERE name = 'id' AND is_first) id USING (uri)
), hits AS (
    SELECT *, CASE WHEN event_s >= batch_min_s THEN batch_min_s END AS offer_s,
        coalesce(batch_min_s * 1000, 9223372036854775807) AS stamp
    FROM judged WHERE verdict = 'hit'
)
