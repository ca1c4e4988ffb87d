-- with: _prepared
SELECT CAST(floor(instruction_len / 10) * 10 AS BIGINT) AS bucket, count(*) AS count
FROM _prepared GROUP BY 1 ORDER BY 1
