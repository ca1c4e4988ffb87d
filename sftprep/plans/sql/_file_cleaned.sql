-- with: _file_records
-- Records read from landed files that pass the cleaning filter, trimmed, input filled.
SELECT file_path,
       trim(instruction, ' ') AS instruction,
       coalesce(trim(input, ' '), '') AS input,
       trim(output, ' ') AS output,
       NULL AS source
FROM _file_records
WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
