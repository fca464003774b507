SELECT (3 - bit_count(grouping(sale_month, category, supplier)))::INT AS depth,
       sale_month, category, supplier,
       count(*) AS line_count,
       count(DISTINCT part_id) AS part_count,
       count(DISTINCT order_ref) AS order_count,
       sum(quantity)::DECIMAL(22, 2) AS total_quantity,
       sum(line_total)::DECIMAL(22, 2) AS total_value
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM fact_sales)
LEFT JOIN dim_part USING (part_id)
GROUP BY ROLLUP (sale_month, category, supplier)
HAVING count(*) > 0
