-- with: _file_objects
SELECT file_path, extra_key, count(*) AS count
FROM (SELECT DISTINCT file_path, ord, unnest(json_keys(obj)) AS extra_key FROM _file_objects) k
WHERE extra_key NOT IN ('instruction', 'input', 'output')
GROUP BY file_path, extra_key
