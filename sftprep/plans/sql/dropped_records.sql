SELECT record_id, reason, CASE WHEN reason = 'too_long' THEN output_len END AS output_len
FROM (
  SELECT record_id,
         CASE WHEN coalesce(trim(instruction, ' '), '') = '' THEN 'blank_instruction'
              WHEN coalesce(trim(output, ' '), '') = '' THEN 'blank_output'
              WHEN CAST(len(regexp_extract_all(coalesce(output, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) > 400 THEN 'too_long' END AS reason,
         CAST(len(regexp_extract_all(coalesce(output, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS output_len
  FROM instruction_records
) r
WHERE reason IS NOT NULL
