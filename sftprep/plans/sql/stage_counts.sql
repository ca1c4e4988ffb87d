-- with: _file_records
SELECT stage, rows FROM (
  SELECT 1 AS o, 'loaded' AS stage, count(*) AS rows FROM _file_records
  UNION ALL SELECT 2, 'cleaned', count(*) FILTER (WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> '') FROM _file_records
  UNION ALL SELECT 3, 'filtered', count(*) FILTER (WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
      AND len(regexp_extract_all(output, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) <= 400) FROM _file_records
) s
