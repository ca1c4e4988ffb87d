SELECT file_path,
       CASE WHEN NOT json_valid(content) THEN 'unparsable'
            WHEN json_type(content) <> 'ARRAY' THEN 'not_array'
            ELSE 'non_object_element' END AS reason
FROM record_files
WHERE NOT json_valid(content) OR json_type(content) <> 'ARRAY'
   OR NOT list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
