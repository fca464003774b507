WITH sales AS (
    SELECT coalesce(lower(trim(category, ' ')), '') AS name, month(sale_date) AS month_no, quantity
    FROM fact_sales LEFT JOIN dim_part USING (part_id)
    WHERE year(sale_date) IN (2024, 2025)),
months AS (
    SELECT month(DATE '2024-01-01' + range::INT) AS month_no, count(*) AS days
    FROM range(731) GROUP BY 1),
monthly AS (
    SELECT name, month_no, coalesce(sum(quantity), 0)::DECIMAL(22, 2) AS quantity
    FROM (SELECT name, unnest(range(1, 13)) AS month_no FROM (SELECT DISTINCT name FROM sales))
    LEFT JOIN sales USING (name, month_no)
    GROUP BY ALL)
SELECT nullif(name, '') AS category, month_no::INT AS month_no, quantity,
       quantity::DOUBLE / days AS daily_demand,
       daily_demand * 731 / nullif(sum(quantity) OVER (PARTITION BY name), 0) AS seasonal_index
FROM monthly JOIN months USING (month_no)
