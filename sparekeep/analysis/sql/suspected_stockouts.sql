WITH sold AS (FROM fact_sales WHERE quantity > 0),
pace AS (
    SELECT part_id, count(DISTINCT sale_date) AS selling_days,
           max(sale_date) - min(sale_date) + 1 AS span, sum(quantity) AS quantity
    FROM sold GROUP BY part_id),
gaps AS (
    SELECT part_id, sale_date + 1 AS gap_start,
           lead(sale_date) OVER (PARTITION BY part_id ORDER BY sale_date) - 1 AS gap_end,
           (gap_end - gap_start + 1)::INT AS idle_days
    FROM (SELECT DISTINCT part_id, sale_date FROM sold))
SELECT gaps.*, idle_days * quantity::DOUBLE / span AS expected_quantity
FROM gaps JOIN pace USING (part_id)
WHERE idle_days * selling_days >= 7 * span
