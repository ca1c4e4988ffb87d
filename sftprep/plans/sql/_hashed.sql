-- with: _prepared
SELECT record_id, instruction, input, output, instruction_len, input_len, output_len, text,
       CASE WHEN h < 0.8 * 4294967296 THEN 'train'
            WHEN h < 0.9 * 4294967296 THEN 'validation'
            ELSE 'test' END AS split
FROM (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
  FROM _prepared
) k
