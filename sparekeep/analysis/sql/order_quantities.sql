WITH lots AS (
    SELECT part_id, 365 * mean_daily_demand AS yearly_demand, 0.25 * unit_cost::DOUBLE AS holding,
           floor(sqrt(2 * yearly_demand * 50 / holding))::BIGINT + unnest([0, 1]) AS order_quantity
    FROM $demand_stats_dense JOIN dim_part USING (part_id)
    WHERE mean_daily_demand > 0 AND unit_cost > 0)
SELECT part_id, yearly_demand, order_quantity,
       yearly_demand / order_quantity AS orders_per_year,
       50 * orders_per_year + holding * order_quantity / 2 AS yearly_cost
FROM lots
WHERE order_quantity > 0
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY yearly_cost, order_quantity) = 1
