SELECT category, period_end, count(*) AS line_count, sum(quantity)::DECIMAL(22, 2) AS quantity,
       sum(line_total)::DECIMAL(22, 2) AS sales_value
FROM (SELECT *, sale_date + unnest(range(7))::INT AS period_end FROM fact_sales)
LEFT JOIN dim_part USING (part_id)
GROUP BY category, period_end
