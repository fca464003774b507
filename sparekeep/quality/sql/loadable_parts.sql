WITH texts AS (SELECT custo AS txt FROM raw_parts)
SELECT line_no, part_code, description, category, supplier, amount AS unit_cost
FROM $dedup_keep_first LEFT JOIN $text_values ON txt = cost_text
WHERE description IS NOT NULL AND (cost_text IS NULL OR amount IS NOT NULL)
