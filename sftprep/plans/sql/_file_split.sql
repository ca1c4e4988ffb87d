-- with: _file_prepared
SELECT CASE WHEN h < 0.8 * 4294967296 THEN 'train'
            WHEN h < 0.9 * 4294967296 THEN 'validation' ELSE 'test' END AS split,
       instruction, input, output, text, instruction_len, input_len, output_len
FROM (
  SELECT *, CAST(('0x' || substr(md5('42:' || md5(instruction) || md5(input) || md5(output)), 1, 8)) AS BIGINT) AS h
  FROM _file_prepared
) k
