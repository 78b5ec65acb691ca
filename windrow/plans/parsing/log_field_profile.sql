WITH {{logs}}, fields AS (
    SELECT unnest(map_keys(contents)) AS field_name, unnest(map_values(contents)) AS value FROM logs
)
SELECT field_name, count(*) AS entries, count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS integer_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM fields
GROUP BY field_name
