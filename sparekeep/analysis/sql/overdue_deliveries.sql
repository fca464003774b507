WITH lines AS (SELECT * REPLACE (nullif(lower(trim(supplier, ' ')), '') AS supplier) FROM deliveries),
usual AS (
    SELECT supplier, grouping(supplier) = 1 AS pooled,
           list_sort(list(received_on - ordered_on))[(95 * count(*) + 99) // 100]::INT AS p95
    FROM lines
    WHERE received_on BETWEEN ordered_on AND DATE '2025-12-31'
    GROUP BY ROLLUP (supplier))
SELECT delivery_id, part_id, supplier, ordered_on, quantity,
       (DATE '2025-12-31' - ordered_on)::INT AS days_open,
       coalesce(p95, (SELECT p95 FROM usual WHERE pooled)) AS usual_days
FROM lines LEFT JOIN usual USING (supplier)
WHERE coalesce(received_on > DATE '2025-12-31', true)
  AND days_open > coalesce(p95, (SELECT p95 FROM usual WHERE pooled))
