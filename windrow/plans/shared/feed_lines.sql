-- Every line of the raw edit feed with its outcome and, if that is ok, its typed values.
feed_objects AS (
    SELECT line_id,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
            -- DuckDB lets a trailing comma pass, which JSON does not.
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[]}]')
        THEN payload END AS object
    FROM edit_feed
), judged_lines AS (
    SELECT line_id,
        CASE WHEN json_type(object, '$.user') = 'VARCHAR' THEN object ->> 'user' END AS name,
        CASE WHEN json_type(object, '$.byteDiff') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(object ->> 'byteDiff' AS INTEGER) END AS diff,
        CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(object ->> 'timestamp' AS BIGINT) END AS millis,
        CASE WHEN object IS NULL THEN 'malformed'
            WHEN name IS NULL THEN 'bad_user'
            WHEN diff IS NULL THEN 'bad_diff'
            WHEN millis BETWEEN 1 AND 9999999999999 THEN 'ok'
            ELSE 'bad_time' END AS outcome
    FROM feed_objects
), feed_lines AS (
    SELECT line_id, outcome, if(outcome = 'ok', name, NULL) AS user_name,
        if(outcome = 'ok', diff, NULL) AS byte_diff,
        make_timestamp(if(outcome = 'ok', millis, NULL) * 1000) AS edit_time
    FROM judged_lines
)
