SELECT record_id, trim(instruction, ' ') AS instruction, trim(input, ' ') AS input, trim(output, ' ') AS output
FROM instruction_records
