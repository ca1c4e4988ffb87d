-- with: _training_sequences
SELECT count(*) AS sequences, count(*) FILTER (WHERE full_tokens > 2048) AS truncated,
       CAST(min(least(full_tokens, 2048)) AS INTEGER) AS min_tokens, CAST(max(least(full_tokens, 2048)) AS INTEGER) AS max_tokens,
       avg(least(full_tokens, 2048)) AS mean_tokens, avg(full_tokens) AS mean_uncapped
FROM _training_sequences WHERE text IS NOT NULL
