-- with: _file_records
SELECT file_path, instruction, input, output FROM _file_records
