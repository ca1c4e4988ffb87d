-- with: _hashed
SELECT model, record_id, prompt, CAST(coalesce(attempts, 0) AS BIGINT) AS failed_attempts
FROM (
  SELECT DISTINCT record_id, CASE WHEN regexp_matches(input, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'Below is an instruction that describes a task, paired with an input that provides further context. Write a response that appropriately completes the request.' || chr(10) || chr(10) || '### Instruction:' || chr(10) || instruction || chr(10) || chr(10) || '### Input:' || chr(10) || input || chr(10) || chr(10) || '### Response:' || chr(10) || '' ELSE 'Below is an instruction that describes a task. Write a response that appropriately completes the request.' || chr(10) || chr(10) || '### Instruction:' || chr(10) || instruction || chr(10) || chr(10) || '### Response:' || chr(10) || '' END AS prompt FROM _hashed WHERE split = 'test'
) test
CROSS JOIN (SELECT DISTINCT model FROM generations) models
LEFT JOIN (
  SELECT model, record_id, count(DISTINCT generation_id) AS attempts, count(output_ids) AS completions
  FROM generations GROUP BY model, record_id
) tries USING (model, record_id)
WHERE coalesce(completions, 0) = 0
