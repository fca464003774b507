WITH closings AS (
    SELECT part_id, sale_date, sum(sum(quantity)) OVER (PARTITION BY part_id ORDER BY sale_date) AS gone
    FROM $stream_load_sales
    WHERE sale_date > DATE '2025-12-31'
    GROUP BY part_id, sale_date)
SELECT part_id, reorder_point, sale_date AS alert_date, (on_hand - gone)::DECIMAL(22, 2) AS stock_left
FROM closings JOIN $inventory_policy USING (part_id) JOIN $stock_on_hand USING (part_id)
WHERE on_hand - gone <= reorder_point
QUALIFY sale_date = min(sale_date) OVER (PARTITION BY part_id)
