SELECT record_id, text,
       list_slice(flatten(list_transform(string_split(text, '<|eot_id|>'), lambda p, i: list_concat(CASE WHEN i > 1 THEN [256] ELSE CAST([] AS INTEGER[]) END, list_transform(regexp_extract_all(hex(encode(p)), '..'), lambda x: CAST('0x' || x AS INTEGER))))), 1, 2048) AS input_ids,
       CAST(strlen(text) - 9 * (len(string_split(text, '<|eot_id|>')) - 1) AS INTEGER) AS full_tokens
FROM (SELECT record_id, CASE WHEN regexp_matches(input, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'Below is an instruction that describes a task, paired with an input that provides further context. Write a response that appropriately completes the request.' || chr(10) || chr(10) || '### Instruction:' || chr(10) || instruction || chr(10) || chr(10) || '### Input:' || chr(10) || input || chr(10) || chr(10) || '### Response:' || chr(10) || output ELSE 'Below is an instruction that describes a task. Write a response that appropriately completes the request.' || chr(10) || chr(10) || '### Instruction:' || chr(10) || instruction || chr(10) || chr(10) || '### Response:' || chr(10) || output END || '<|eot_id|>' AS text FROM instruction_records) r
