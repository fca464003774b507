SELECT min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id, order_ref, part_id, sale_date,
       count(*) AS copies,
       (sum(quantity) - quantity)::DECIMAL(22, 2) AS excess_quantity,
       (sum(line_total) - arg_min(line_total, sale_id))::DECIMAL(22, 2) AS excess_value
FROM fact_sales
WHERE order_ref IS NOT NULL
GROUP BY order_ref, part_id, sale_date, quantity, unit_price
HAVING count(*) > 1
