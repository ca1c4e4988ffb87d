-- with: _prepared
SELECT CASE WHEN input_len > 0 THEN 'true' ELSE 'false' END AS has_input, count(*) AS count
FROM _prepared GROUP BY 1
