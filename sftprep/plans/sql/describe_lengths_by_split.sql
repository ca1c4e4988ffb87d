-- with: _hashed
SELECT split, 'count' AS summary, CAST(count(instruction_len) AS DOUBLE) AS instruction_len,
       CAST(count(input_len) AS DOUBLE) AS input_len, CAST(count(output_len) AS DOUBLE) AS output_len FROM _hashed GROUP BY split
UNION ALL SELECT split, 'mean', avg(instruction_len), avg(input_len), avg(output_len) FROM _hashed GROUP BY split
UNION ALL SELECT split, 'stddev', stddev_samp(instruction_len), stddev_samp(input_len), stddev_samp(output_len) FROM _hashed GROUP BY split
UNION ALL SELECT split, 'min', CAST(min(instruction_len) AS DOUBLE), CAST(min(input_len) AS DOUBLE), CAST(min(output_len) AS DOUBLE) FROM _hashed GROUP BY split
UNION ALL SELECT split, 'max', CAST(max(instruction_len) AS DOUBLE), CAST(max(input_len) AS DOUBLE), CAST(max(output_len) AS DOUBLE) FROM _hashed GROUP BY split
