SELECT part_id, sale_date,
       sum(quantity)::DECIMAL(22, 2) AS quantity,
       sum(line_total)::DECIMAL(22, 2) AS sales_value,
       count(*) AS line_count
FROM $trailing_window
GROUP BY part_id, sale_date
