WITH stocked AS (
    SELECT part_id, abc_class, on_hand, unit_cost, reorder_point,
           CASE WHEN mean_daily_demand > 0 THEN mean_daily_demand END AS demand
    FROM $stock_on_hand LEFT JOIN $label_parts USING (part_id) LEFT JOIN dim_part USING (part_id))
SELECT part_id, abc_class, on_hand, on_hand / demand AS days_of_cover,
       floor(round(on_hand - if(demand IS NULL, 0, reorder_point + 180 * demand), 9))::BIGINT
           AS excess_quantity,
       (excess_quantity * unit_cost)::DECIMAL(22, 2) AS excess_value
FROM stocked
WHERE coalesce(excess_quantity, round(on_hand - 180 * demand, 9)) >= 1
