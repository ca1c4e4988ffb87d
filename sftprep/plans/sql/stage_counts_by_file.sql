-- with: _file_records
SELECT file_path, count(*) AS loaded,
       count(*) FILTER (WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> '') AS cleaned,
       count(*) FILTER (WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
           AND len(regexp_extract_all(output, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) <= 400) AS filtered
FROM (
  SELECT file_path, instruction, output FROM _file_records
  UNION ALL
  SELECT file_path, NULL, NULL FROM record_files WHERE false
) r
GROUP BY file_path
UNION ALL
SELECT file_path, 0, 0, 0 FROM record_files f
WHERE NOT EXISTS (SELECT 1 FROM _file_records r WHERE r.file_path = f.file_path)
