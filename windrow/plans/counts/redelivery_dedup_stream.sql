WITH {{hits}}, {{batches}}
SELECT window_start, path, key, count(*) AS count
FROM hits
WHERE batch_id IN (SELECT batch_id FROM first_deliveries)
GROUP BY ALL
