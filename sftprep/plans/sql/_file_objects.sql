-- The objects each landed file's records come from: the elements of an array
-- of objects, or the first top-level value when it is an object (a JSON Lines
-- file is read up to its first line).  Files with no such objects are absent.
SELECT file_path, ord, obj
FROM (
  SELECT file_path, generate_subscripts(elems, 1) AS ord, unnest(elems) AS obj
  FROM (
    SELECT file_path, CAST(json_extract(content, '$[*]') AS JSON[]) AS elems
    FROM record_files
    WHERE json_valid(content) AND json_type(content) = 'ARRAY'
  ) a
  WHERE list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')) OR len(elems) = 0
) arrays
WHERE obj IS NOT NULL
UNION ALL
SELECT file_path, 1, CAST(content AS JSON) FROM record_files
WHERE json_valid(content) AND json_type(content) = 'OBJECT'
UNION ALL
SELECT file_path, 1, CAST(split_part(content, chr(10), 1) AS JSON) FROM record_files
WHERE NOT json_valid(content) AND json_valid(split_part(content, chr(10), 1))
  AND json_type(split_part(content, chr(10), 1)) = 'OBJECT'
