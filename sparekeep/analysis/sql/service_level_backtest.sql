WITH daily AS (
    SELECT part_id, sale_date, coalesce(sum(quantity), 0) AS quantity
    FROM (SELECT part_id, DATE '2024-01-01' + unnest(range(366))::INT AS sale_date
          FROM (SELECT DISTINCT part_id FROM fact_sales WHERE year(sale_date) = 2024))
    LEFT JOIN fact_sales USING (part_id, sale_date)
    GROUP BY ALL),
stats AS (SELECT part_id, avg(quantity) AS mean, stddev_samp(quantity) AS std FROM daily GROUP BY 1),
runs AS (
    SELECT part_id, demand,
           round((mean * lead_time + 1.65 * std * sqrt(lead_time))::DECIMAL(38, 11), 2) AS point
    FROM stats JOIN $lead_time_runs USING (part_id))
SELECT part_id, point::DECIMAL(22, 2) AS reorder_point,
       count(*)::INT AS run_count,
       (count(*) FILTER (demand > point))::INT AS short_runs,
       max(demand) AS peak_demand,
       avg((demand <= point)::INT) AS achieved_level
FROM runs
GROUP BY part_id, point
