WITH daily AS (SELECT part_id, sale_date, sum(quantity) AS quantity FROM fact_sales GROUP BY ALL),
baselines AS (
    SELECT today.part_id, today.sale_date, today.quantity::DECIMAL(22, 2) AS quantity,
           avg(coalesce(earlier.quantity, 0)) AS baseline_mean,
           stddev_samp(coalesce(earlier.quantity, 0)) AS baseline_std
    FROM (SELECT *, sale_date - unnest(range(1, 29))::INT AS earlier_date FROM daily) AS today
    LEFT JOIN daily AS earlier
      ON earlier.part_id = today.part_id AND earlier.sale_date = earlier_date
    GROUP BY ALL
    HAVING count(earlier.quantity) >= 7)
SELECT * FROM baselines WHERE quantity - baseline_mean - 3 * baseline_std > 1e-10
