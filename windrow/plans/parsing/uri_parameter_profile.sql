WITH {{logs}}, uris AS (SELECT uri FROM logs), {{uri_parts}}
SELECT path, name AS param, count(*) FILTER (is_first) AS logs, count(*) AS occurrences,
    count(DISTINCT value) FILTER (is_first) AS distinct_values,
    count(number) FILTER (is_first) AS integer_logs
FROM uris JOIN paths USING (uri) JOIN parameters USING (uri)
GROUP BY ALL
