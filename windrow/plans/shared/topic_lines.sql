-- Every topic message with its user and sum, which are null if it is not valid.
topic_lines AS (
    SELECT msg_offset,
        TRY_CAST(regexp_extract(message, '(?s)^\((.*),([+-]?[0-9]+)\)$', 2) AS BIGINT) AS sum_diff,
        CASE WHEN sum_diff IS NOT NULL
            THEN regexp_extract(message, '(?s)^\((.*),([+-]?[0-9]+)\)$', 1) END AS user_name
    FROM topic_messages
)
