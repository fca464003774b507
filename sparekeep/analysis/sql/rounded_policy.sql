-- The stored form of the policy over the enclosing statement's sales and parts.
SELECT * REPLACE (
    round(cumulative_pct::DECIMAL(38, 11), 2)::DECIMAL(22, 2) AS cumulative_pct,
    round(mean_daily_demand::DECIMAL(38, 11), 4)::DECIMAL(22, 4) AS mean_daily_demand,
    round(std_daily_demand::DECIMAL(38, 11), 4)::DECIMAL(22, 4) AS std_daily_demand,
    round(safety_stock::DECIMAL(38, 11), 2)::DECIMAL(22, 2) AS safety_stock,
    round(reorder_point::DECIMAL(38, 11), 2)::DECIMAL(22, 2) AS reorder_point)
FROM $unrounded_policy
