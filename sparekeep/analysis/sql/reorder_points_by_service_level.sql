WITH stats AS (
    SELECT s.*, coalesce(lead_time_days, 7) AS lead_time,
           unnest([90, 95, 99]) AS service_level, unnest([1.28, 1.65, 2.33]) AS z
    FROM $demand_stats_dense AS s LEFT JOIN dim_part USING (part_id))
SELECT part_id, service_level, lead_time AS lead_time_days,
       CASE WHEN lead_time >= 0 THEN z * std_daily_demand * sqrt(lead_time) END AS safety_stock,
       mean_daily_demand * lead_time + safety_stock AS reorder_point
FROM stats
