SELECT record_id, instruction, input, output, source, created_at
FROM instruction_records
WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
