-- with: _train_tokens
SELECT record_id, full_tokens FROM _train_tokens WHERE full_tokens > 2048
