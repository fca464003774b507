WITH sales AS $trailing_window
SELECT sale_date,
       (row_number() OVER (ORDER BY sale_date))::INT AS day_no,
       count(part_id) AS line_count,
       count(DISTINCT part_id) AS part_count,
       coalesce(sum(quantity), 0)::DECIMAL(22, 2) AS quantity,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_value
FROM $calendar_days LEFT JOIN sales USING (sale_date)
GROUP BY sale_date
