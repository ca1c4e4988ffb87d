SELECT record_id, coalesce(input, '') AS input FROM instruction_records
