WITH sales AS (
    SELECT part_id, (sale_date - DATE '2025-01-02') // 7 + 1 AS week_no, quantity
    FROM fact_sales WHERE sale_date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31'),
weekly AS (
    SELECT part_id, week_no, coalesce(sum(quantity), 0) AS quantity
    FROM (SELECT part_id, unnest(range(1, 53)) AS week_no FROM (SELECT DISTINCT part_id FROM sales))
    LEFT JOIN sales USING (part_id, week_no)
    GROUP BY ALL)
SELECT part_id, avg(quantity) AS mean_weekly_demand,
       regr_slope(quantity, week_no) AS slope,
       regr_intercept(quantity, week_no) + 53 * slope AS next_week,
       CASE WHEN min(quantity) < max(quantity) THEN regr_r2(quantity, week_no) END AS r_squared
FROM weekly
GROUP BY part_id
