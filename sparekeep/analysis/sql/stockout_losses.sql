WITH days AS (
    SELECT DISTINCT part_id, DATE '2025-01-01' + n::INT AS sale_date, true AS is_out
    FROM stockouts, range(365) AS offsets(n)
    WHERE part_id IS NOT NULL AND sale_date BETWEEN first_day AND coalesce(last_day, sale_date)),
logged AS (SELECT part_id, count(*) AS days_out FROM days GROUP BY part_id),
sold AS (
    SELECT part_id,
           sum(quantity) FILTER (is_out IS NULL) AS units,
           sum(line_total) FILTER (is_out IS NULL) AS revenue,
           sum(quantity) FILTER (is_out) AS units_out,
           sum(line_total) FILTER (is_out) AS revenue_out
    FROM fact_sales LEFT JOIN days USING (part_id, sale_date)
    WHERE year(sale_date) = 2025 GROUP BY part_id)
SELECT part_id, days_out, (365 - days_out) / 365 AS availability,
       coalesce(units, 0) / nullif(365 - days_out, 0) AS daily_demand_in_stock,
       CASE WHEN days_out < 365 THEN greatest(
           daily_demand_in_stock * days_out - coalesce(units_out, 0), 0) END AS lost_quantity,
       CASE WHEN days_out < 365 THEN greatest(
           coalesce(revenue, 0) / (365 - days_out) * days_out - coalesce(revenue_out, 0), 0)
       END AS lost_value
FROM logged LEFT JOIN sold USING (part_id)
