WITH uris AS (SELECT page_id, url AS uri FROM pages), {{uri_parts}}
SELECT page_id, coalesce(param_pos, 0) AS param_pos, path, name, value
FROM uris LEFT JOIN paths USING (uri) LEFT JOIN parameters USING (uri)
