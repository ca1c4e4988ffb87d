-- with: _prepared
SELECT record_id, substr(text, 1, 300) AS preview
FROM _prepared
ORDER BY record_id
LIMIT 1
