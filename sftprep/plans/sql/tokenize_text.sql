-- with: _train_tokens
SELECT record_id, input_ids, CAST(len(input_ids) AS INTEGER) AS n_tokens, full_tokens > 2048 AS truncated FROM _train_tokens
