SELECT source,
       count(*) AS loaded,
       count(*) FILTER (WHERE cleaned) AS cleaned,
       count(*) FILTER (WHERE cleaned AND CAST(len(regexp_extract_all(coalesce(output, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) <= 400) AS kept
FROM (
  SELECT source, output,
         coalesce(trim(instruction, ' ') <> '' AND trim(output, ' ') <> '', false) AS cleaned
  FROM instruction_records
) f
GROUP BY source
