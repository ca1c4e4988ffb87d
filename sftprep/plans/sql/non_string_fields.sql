-- with: _file_objects
SELECT file_path, field, count(*) AS count
FROM (
  SELECT file_path, 'instruction' AS field, json_type(obj, '$.instruction') AS kind FROM _file_objects
  UNION ALL SELECT file_path, 'input', json_type(obj, '$.input') FROM _file_objects
  UNION ALL SELECT file_path, 'output', json_type(obj, '$.output') FROM _file_objects
) t
WHERE kind IS NOT NULL AND kind NOT IN ('VARCHAR', 'NULL')
GROUP BY file_path, field
