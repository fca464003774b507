WITH RECURSIVE weekly AS MATERIALIZED (
    SELECT part_id, (sale_date - DATE '2024-01-04') // 7 + 1 AS week_no,
           greatest(sum(quantity), 0) AS demand
    FROM fact_sales
    WHERE sale_date BETWEEN DATE '2024-01-04' AND DATE '2025-12-31'
    GROUP BY ALL),
steps(part_id, alpha, week_no, level, squared_error) AS (
    SELECT part_id, unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE, 5,
           sum(if(week_no <= 4, demand, 0))::DOUBLE / 4, 0::DOUBLE
    FROM weekly GROUP BY part_id
    UNION ALL
    SELECT part_id, alpha, week_no + 1, level + alpha * (coalesce(demand, 0) - level),
           squared_error + (coalesce(demand, 0) - level) ** 2
    FROM steps LEFT JOIN weekly USING (part_id, week_no)
    WHERE week_no <= 104),
tied AS (
    FROM steps WHERE week_no = 105
    QUALIFY squared_error <= (1 + 1e-9) * min(squared_error) OVER (PARTITION BY part_id))
SELECT part_id, alpha, level AS weekly_forecast, sqrt(squared_error / 100) AS rmse
FROM tied
QUALIFY alpha = min(alpha) OVER (PARTITION BY part_id)
