-- Every index document with its outcome and, as far as they can be read, its typed values.
document_objects AS (
    SELECT doc_id, indexed_at,
        CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            -- DuckDB lets a trailing comma pass, which JSON does not.
            AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[]}]')
        THEN body END AS object
    FROM index_documents
), typed_documents AS (
    SELECT doc_id, indexed_at, object ->> 'path' AS path,
        TRY_CAST(object ->> 'key' AS INTEGER) AS key,
        TRY_CAST(object ->> 'count' AS INTEGER) AS count,
        TRY_CAST(object ->> 'timestamp' AS BIGINT) AS "timestamp",
        list_transform(['$.path', '$.key', '$.count', '$.timestamp'],
            lambda member: coalesce(json_type(object, member), 'NULL')) AS kinds,
        list_transform(['$.key', '$.count', '$.timestamp'],
            lambda member: regexp_full_match(object ->> member, '[+-]?[0-9]+')) AS integral,
        CASE WHEN object IS NULL THEN 'malformed'
            WHEN list_contains(kinds, 'NULL') THEN 'missing_field'
            WHEN list_distinct(kinds) <> ['VARCHAR'] OR list_contains(integral, false)
                OR key IS NULL OR count IS NULL OR "timestamp" IS NULL THEN 'bad_type'
            ELSE 'ok' END AS outcome
    FROM document_objects
)
