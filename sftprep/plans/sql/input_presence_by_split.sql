-- with: _hashed
SELECT split, CASE WHEN input_len > 0 THEN 'true' ELSE 'false' END AS has_input, count(*) AS count
FROM _hashed GROUP BY 1, 2
