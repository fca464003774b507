SELECT DISTINCT order_ref, part_id FROM fact_sales WHERE quantity > 0 AND order_ref IS NOT NULL
