SELECT part_id, avg(quantity) AS mean_daily_demand,
       coalesce(stddev_samp(quantity), 0) AS std_daily_demand
FROM $fill_demand_gaps
GROUP BY part_id
