WITH counts AS (
    SELECT part_id, counted_on, counted_quantity FROM stock_counts
    WHERE part_id IS NOT NULL AND counted_quantity IS NOT NULL AND counted_on IS NOT NULL
    QUALIFY count_id = max(count_id) OVER (PARTITION BY part_id, counted_on)),
days AS (
    SELECT counts.*, DATE '2025-01-01' + n::INT AS day FROM counts, range(365) AS offsets(n)
    WHERE counted_on <= day
    QUALIFY counted_on = max(counted_on) OVER (PARTITION BY part_id, day)),
stocked AS (
    SELECT part_id,
           counted_quantity
           + (SELECT coalesce(sum(quantity), 0) FROM deliveries
              WHERE part_id = days.part_id AND received_on > counted_on AND received_on <= day)
           - (SELECT coalesce(sum(quantity), 0) FROM fact_sales
              WHERE part_id = days.part_id AND sale_date > counted_on AND sale_date <= day) AS on_hand,
           (SELECT coalesce(sum(quantity), 0) FROM fact_sales
            WHERE part_id = days.part_id AND sale_date = day) AS sold
    FROM days),
tracked AS (
    SELECT part_id, count(*) AS tracked_days, count(*) FILTER (on_hand <= 0) AS empty_days,
           avg(greatest(on_hand, 0)) AS mean_stock, sum(sold)::DECIMAL(22, 2) AS sold_quantity
    FROM stocked GROUP BY part_id)
SELECT part_id, abc_class, tracked.* EXCLUDE (part_id),
       sold_quantity / nullif(mean_stock, 0) * 365 / tracked_days AS yearly_turns,
       mean_stock * unit_cost AS tied_capital
FROM tracked LEFT JOIN $abc_classify USING (part_id) LEFT JOIN dim_part USING (part_id)
