-- with: _hashed
SELECT split, instruction, input, output, text, instruction_len, input_len, output_len FROM _hashed
