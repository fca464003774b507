WITH layers AS (
    SELECT part_id, received_on, quantity, unit_cost,
           sum(quantity) OVER (PARTITION BY part_id ORDER BY received_on DESC, delivery_id DESC)
               - quantity AS newer
    FROM deliveries WHERE quantity > 0 AND received_on <= DATE '2025-12-31'),
used AS (
    SELECT stock.part_id, on_hand, received_on, coalesce(unit_cost, 0) AS cost,
           coalesce(least(quantity, on_hand - newer), 0) AS assigned
    FROM $stock_on_hand AS stock
    LEFT JOIN layers ON layers.part_id = stock.part_id AND newer < on_hand
    WHERE on_hand > 0)
SELECT part_id, on_hand,
       (on_hand - sum(assigned))::DECIMAL(22, 2) AS unexplained_quantity,
       round(sum(assigned * cost), 2)::DECIMAL(22, 2) AS stock_value,
       round(sum(if(received_on < DATE '2024-12-31', assigned * cost, 0)), 2)::DECIMAL(22, 2)
           AS old_value,
       min(received_on) AS oldest_receipt
FROM used
GROUP BY part_id, on_hand
