WITH members AS (SELECT *, count(*) OVER (PARTITION BY part_id) AS orders FROM $order_members)
SELECT one.part_id, other.part_id AS companion_id, count(*) AS shared_orders,
       one.orders AS part_orders, other.orders AS companion_orders
FROM members AS one JOIN members AS other USING (order_ref)
WHERE one.part_id <> other.part_id
GROUP BY ALL
