WITH sales AS (SELECT *, month(sale_date) AS month_no FROM fact_sales WHERE year(sale_date) = 2025),
amounts AS (SELECT 0 AS grp, part_id AS id, sum(line_total) AS amount FROM sales GROUP BY part_id),
monthly AS (
    SELECT part_id, month_no, coalesce(sum(quantity), 0) AS quantity
    FROM (SELECT id AS part_id, unnest(range(1, 13)) AS month_no FROM amounts)
    LEFT JOIN sales USING (part_id, month_no)
    GROUP BY ALL),
steadiness AS (
    SELECT part_id, avg(quantity) AS mean_monthly_demand,
           CASE WHEN sum(quantity) > 0 THEN stddev_samp(quantity) / avg(quantity) END AS variation
    FROM monthly GROUP BY part_id)
SELECT part_id, abc_class, mean_monthly_demand, variation,
       CASE WHEN round(variation, 12) <= 0.5 THEN 'X'
            WHEN round(variation, 12) <= 1 THEN 'Y'
            ELSE 'Z' END AS xyz_class
FROM steadiness JOIN $pareto_curve ON id = part_id
