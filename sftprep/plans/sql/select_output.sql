-- with: _prepared
SELECT instruction, input, output, text, instruction_len, input_len, output_len FROM _prepared
