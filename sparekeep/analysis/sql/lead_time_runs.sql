-- The demand in every run of 2025, for each part that ever sold.
WITH runs AS (
    SELECT part_id, lead_time, DATE '2025-01-01' + unnest(range(366 - lead_time))::INT AS first_day
    FROM (SELECT DISTINCT part_id, coalesce(lead_time_days, 7) AS lead_time
          FROM fact_sales LEFT JOIN dim_part USING (part_id))
    WHERE lead_time BETWEEN 1 AND 365)
SELECT part_id, lead_time, first_day, coalesce(sum(quantity), 0)::DECIMAL(22, 2) AS demand
FROM (SELECT *, first_day + unnest(range(lead_time))::INT AS sale_date FROM runs)
LEFT JOIN fact_sales USING (part_id, sale_date)
GROUP BY ALL
