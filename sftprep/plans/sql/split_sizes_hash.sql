-- with: _hashed
SELECT n.split, CAST(count(h.split) AS BIGINT) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) n(split)
LEFT JOIN _hashed h ON h.split = n.split
GROUP BY n.split
