SELECT model, count(*) AS generations,
       count(*) FILTER (WHERE output_ids IS NULL) AS failed,
       count(*) FILTER (WHERE output_ids IS NOT NULL AND list_contains(new_ids, 256)) AS ended,
       count(*) FILTER (WHERE output_ids IS NOT NULL AND NOT list_contains(new_ids, 256) AND len(new_ids) >= max_new_tokens) AS capped,
       count(*) FILTER (WHERE output_ids IS NOT NULL AND NOT list_contains(new_ids, 256) AND len(new_ids) < max_new_tokens) AS other,
       avg(len(new_ids)) FILTER (WHERE output_ids IS NOT NULL) AS mean_new_tokens
FROM (
  SELECT DISTINCT ON (generation_id) generation_id, model, max_new_tokens, output_ids,
         list_slice(output_ids, len(prompt_ids) + 1, len(output_ids)) AS new_ids
  FROM generations
) g
GROUP BY model
