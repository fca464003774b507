WITH latest AS (
    SELECT part_id, counted_on, counted_quantity FROM stock_counts
    WHERE part_id IS NOT NULL AND counted_quantity IS NOT NULL AND counted_on <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY counted_on DESC, count_id DESC) = 1),
moved AS (
    SELECT *,
           (SELECT coalesce(sum(quantity), 0)::DECIMAL(22, 2) FROM deliveries
            WHERE part_id = latest.part_id
              AND received_on > counted_on AND received_on <= DATE '2025-12-31') AS received,
           (SELECT coalesce(sum(quantity), 0)::DECIMAL(22, 2) FROM fact_sales
            WHERE part_id = latest.part_id
              AND sale_date > counted_on AND sale_date <= DATE '2025-12-31') AS sold
    FROM latest)
SELECT *, (counted_quantity + received - sold)::DECIMAL(22, 2) AS on_hand FROM moved
