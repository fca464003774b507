SELECT part_id,
       sum(quantity)::DECIMAL(22, 2) AS total_quantity,
       sum(line_total)::DECIMAL(22, 2) AS total_value
FROM $trailing_window
GROUP BY part_id
