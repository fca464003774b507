SELECT part_id, sale_date, quantity, line_total
FROM fact_sales
WHERE sale_date >= DATE '2025-12-31' - 365
