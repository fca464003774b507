SELECT part_code, count(*) AS line_count, min(line_no) AS first_line_no,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS dropped_value,
       EXISTS (FROM raw_parts WHERE codigo = part_code) AS in_extract
FROM $conform_types ANTI JOIN dim_part USING (part_code)
GROUP BY part_code
