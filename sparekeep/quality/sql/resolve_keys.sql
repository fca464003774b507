SELECT part_code, lines.* EXCLUDE (part_code), part_id
FROM $map_columns AS lines JOIN dim_part USING (part_code)
