SELECT * RENAME (line_no AS first_line_no),
       (SELECT count(*) FROM raw_parts WHERE codigo = part_code) AS rows_seen
FROM $dedup_keep_first
