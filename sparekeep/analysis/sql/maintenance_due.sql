WITH vehicles AS (
    SELECT order_ref, max(vehicle_id) AS vehicle_id FROM service_orders
    GROUP BY order_ref HAVING count(DISTINCT vehicle_id) = 1),
services AS (
    SELECT vehicle_id, part_id, count(DISTINCT sale_date) AS service_count,
           max(sale_date) AS last_date,
           ((last_date - min(sale_date)) // nullif(service_count - 1, 0))::INT AS interval_days,
           last_date + interval_days AS due_date
    FROM fact_sales JOIN vehicles USING (order_ref)
    WHERE quantity > 0 AND sale_date <= DATE '2025-12-31'
    GROUP BY vehicle_id, part_id
    HAVING service_count >= 3)
SELECT *, if(due_date < DATE '2025-12-31', 'overdue', 'due') AS status
FROM services
WHERE due_date <= DATE '2026-01-30'
