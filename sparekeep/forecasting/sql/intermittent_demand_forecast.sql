WITH demand_days AS (
    SELECT part_id, sale_date, sum(quantity)::DOUBLE AS size,
           (sale_date - lag(sale_date, 1, DATE '2023-12-31')
                OVER (PARTITION BY part_id ORDER BY sale_date))::DOUBLE AS gap
    FROM fact_sales
    WHERE year(sale_date) IN (2024, 2025)
    GROUP BY part_id, sale_date
    HAVING sum(quantity) > 0)
SELECT part_id, count(*) AS demand_days,
       list_reduce(list(size ORDER BY sale_date), lambda so_far, x: 0.9 * so_far + 0.1 * x)
           AS demand_size,
       list_reduce(list(gap ORDER BY sale_date), lambda so_far, x: 0.9 * so_far + 0.1 * x)
           AS demand_interval,
       demand_size / demand_interval AS daily_forecast
FROM demand_days
GROUP BY part_id
