SELECT part_id, companion_id, shared_orders,
       shared_orders / part_orders AS confidence,
       confidence / (companion_orders / (SELECT count(DISTINCT order_ref) FROM $order_members)) AS lift
FROM $shared_orders
WHERE shared_orders >= 5
