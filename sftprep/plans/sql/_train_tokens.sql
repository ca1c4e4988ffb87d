-- with: _hashed
SELECT record_id, list_slice(flatten(list_transform(string_split(text, '<|eot_id|>'), lambda p, i: list_concat(CASE WHEN i > 1 THEN [256] ELSE CAST([] AS INTEGER[]) END, list_transform(regexp_extract_all(hex(encode(p)), '..'), lambda x: CAST('0x' || x AS INTEGER))))), 1, 2048) AS input_ids, CAST(strlen(text) - 9 * (len(string_split(text, '<|eot_id|>')) - 1) AS INTEGER) AS full_tokens
FROM (SELECT record_id, text || '<|eot_id|>' AS text FROM _hashed WHERE split = 'train') t
