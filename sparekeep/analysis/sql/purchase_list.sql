WITH positions AS (
    SELECT part_id, supplier, abc_class, reorder_point, on_hand, unit_cost,
           (SELECT coalesce(sum(quantity), 0)::DECIMAL(22, 2) FROM deliveries
            WHERE deliveries.part_id = dim_part.part_id AND ordered_on <= DATE '2025-12-31'
              AND (received_on IS NULL OR received_on > DATE '2025-12-31')) AS on_order
    FROM dim_part JOIN $inventory_policy USING (part_id) JOIN $stock_on_hand USING (part_id)
    WHERE active IS NOT FALSE)
SELECT * EXCLUDE (unit_cost),
       floor(reorder_point - on_hand - on_order)::BIGINT + 1 AS order_quantity,
       (order_quantity * unit_cost)::DECIMAL(22, 2) AS order_value
FROM positions
WHERE on_hand + on_order <= reorder_point
