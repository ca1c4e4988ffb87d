-- with: _prepared
SELECT record_id, instruction, input, output, instruction_len, input_len, output_len, text FROM _prepared
