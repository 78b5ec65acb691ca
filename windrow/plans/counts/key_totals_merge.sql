WITH {{hits}}, {{typed_documents}}, opening AS (
    SELECT path, key, sum(count)::BIGINT AS old_total
    FROM (SELECT DISTINCT path, key, count, "timestamp" FROM typed_documents WHERE outcome = 'ok')
    GROUP BY ALL
), counted AS (
    SELECT path, key, count(*) AS n FROM hits GROUP BY ALL
)
SELECT path, key, old_total, coalesce(n, 0) AS added,
    coalesce(old_total, 0) + coalesce(n, 0) AS new_total,
    CASE WHEN n IS NULL THEN 'kept' WHEN old_total IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM opening FULL JOIN counted USING (path, key)
