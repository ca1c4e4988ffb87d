-- with: _hashed
SELECT record_id, instruction, input, output, instruction_len, input_len, output_len, text, split FROM _hashed
