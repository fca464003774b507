WITH priced AS (FROM fact_sales WHERE unit_price > 0),
medians AS (
    SELECT part_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY part_id HAVING count(*) >= 5)
SELECT sale_id, part_id, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction,
       round(quantity::DECIMAL(25, 2) * (unit_price - median_price), 2)::DECIMAL(22, 2) AS value_effect
FROM priced JOIN medians USING (part_id)
WHERE unit_price >= 4 * median_price OR 4 * unit_price <= median_price
