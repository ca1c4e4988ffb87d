-- with: _train_tokens
SELECT count(*) AS examples, CAST(coalesce(sum(least(full_tokens, 2048)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(full_tokens), 0) AS BIGINT) AS uncapped_tokens, count(*) FILTER (WHERE full_tokens > 2048) AS truncated
FROM _train_tokens
