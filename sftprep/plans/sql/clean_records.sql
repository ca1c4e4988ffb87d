-- with: _cleaned
SELECT record_id, instruction, input, output, source, created_at FROM _cleaned
