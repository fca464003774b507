-- The policy over the enclosing statement's sales and parts.
WITH amounts AS (
    SELECT 0 AS grp, part_id AS id, sum(line_total) AS amount FROM sales GROUP BY part_id),
stats AS (
    SELECT part_id, coalesce(lead_time_days, 7) AS lead_time,
           sum(quantity)::DECIMAL(22, 2) AS total_quantity,
           avg(quantity) AS mean_daily_demand,
           coalesce(stddev_samp(quantity), 0) AS std_daily_demand
    FROM $dense_series LEFT JOIN parts USING (part_id)
    GROUP BY ALL)
SELECT part_id, total_quantity, amount::DECIMAL(22, 2) AS total_value, cumulative_pct, abc_class,
       mean_daily_demand, std_daily_demand,
       CASE WHEN lead_time >= 0 THEN 1.65 * std_daily_demand * sqrt(lead_time) END AS safety_stock,
       mean_daily_demand * lead_time + safety_stock AS reorder_point
FROM stats JOIN $pareto_curve ON id = part_id
