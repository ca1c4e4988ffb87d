SELECT generation_id, record_id, CAST(len(prompt_ids) AS INTEGER) AS prompt_tokens, CAST(len(output_ids) AS INTEGER) AS output_tokens
FROM generations
WHERE output_ids IS NOT NULL
  AND (len(output_ids) < len(prompt_ids) OR list_slice(output_ids, 1, len(prompt_ids)) <> prompt_ids)
