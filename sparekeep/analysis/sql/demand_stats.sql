SELECT part_id, (SELECT count(*) FROM $sales_calendar) AS calendar_days, selling_days,
       mean_daily_demand, std_daily_demand
FROM $demand_stats_dense
JOIN (SELECT part_id, count(*) AS selling_days FROM $daily_demand GROUP BY part_id) USING (part_id)
