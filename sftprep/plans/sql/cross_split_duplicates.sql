-- with: _hashed
SELECT instruction, input, output, list_sort(list_distinct(list(split))) AS splits, count(*) AS rows
FROM _hashed
GROUP BY instruction, input, output
HAVING count(DISTINCT split) > 1
