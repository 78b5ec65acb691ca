WITH {{typed_documents}}
SELECT doc_id, outcome, path, key, count, "timestamp" FROM typed_documents WHERE outcome = 'ok'
UNION ALL
SELECT doc_id, outcome, NULL, NULL, NULL, NULL FROM typed_documents WHERE outcome <> 'ok'
