WITH sorted AS (
    SELECT part_id, lead_time, list(demand ORDER BY demand) AS demands
    FROM $lead_time_runs
    WHERE part_id IN (SELECT part_id FROM fact_sales WHERE year(sale_date) = 2025)
    GROUP BY ALL)
SELECT part_id, lead_time AS lead_time_days,
       demands[(90 * len(demands) + 99) // 100] AS point_90,
       demands[(95 * len(demands) + 99) // 100] AS point_95,
       demands[(99 * len(demands) + 99) // 100] AS point_99
FROM sorted
