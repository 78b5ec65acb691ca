WITH {{typed_documents}}
SELECT first(doc_id ORDER BY indexed_at, doc_id) AS doc_id, path, key, count, "timestamp",
    count(*) AS copies
FROM typed_documents
WHERE outcome = 'ok'
GROUP BY path, key, count, "timestamp"
