-- with: _training_sequences
SELECT record_id, text, input_ids, CAST(len(input_ids) AS INTEGER) AS n_tokens, full_tokens > 2048 AS truncated
FROM _training_sequences
