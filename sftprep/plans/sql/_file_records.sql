-- with: _file_objects
SELECT file_path, json_extract_string(obj, '$.instruction') AS instruction,
       json_extract_string(obj, '$.input') AS input, json_extract_string(obj, '$.output') AS output
FROM _file_objects
UNION ALL
SELECT file_path, NULL, NULL, NULL FROM record_files f
WHERE NOT EXISTS (SELECT 1 FROM _file_objects o WHERE o.file_path = f.file_path)
  AND NOT coalesce(CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN json_array_length(content) = 0 END, false)
