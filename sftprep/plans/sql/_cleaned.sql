-- Records passing the cleaning filter, trimmed of U+0020, input filled.
SELECT record_id,
       trim(instruction, ' ') AS instruction,
       coalesce(trim(input, ' '), '') AS input,
       trim(output, ' ') AS output,
       source, created_at
FROM instruction_records
WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
