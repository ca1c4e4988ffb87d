-- with: _prepared
SELECT field, CAST(floor(value / 10) * 10 AS BIGINT) AS bucket, count(*) AS count
FROM (
  SELECT 'instruction_len' AS field, instruction_len AS value FROM _prepared
  UNION ALL SELECT 'input_len', input_len FROM _prepared
  UNION ALL SELECT 'output_len', output_len FROM _prepared
) v
GROUP BY 1, 2
