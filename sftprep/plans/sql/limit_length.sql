SELECT record_id, output_len
FROM (SELECT record_id, CAST(len(regexp_extract_all(coalesce(output, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS output_len FROM instruction_records) m
WHERE output_len <= 400
