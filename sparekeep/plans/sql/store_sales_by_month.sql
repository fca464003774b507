SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS line_count,
       count(DISTINCT part_id) AS part_count, min(sale_date) AS first_date,
       max(sale_date) AS last_date, sum(quantity)::DECIMAL(22, 2) AS total_quantity,
       sum(line_total)::DECIMAL(22, 2) AS total_value
FROM $trailing_window
GROUP BY 1
