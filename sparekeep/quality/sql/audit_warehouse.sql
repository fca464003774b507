WITH part_rules AS (
    SELECT part_id AS id, lead_time_days < 0 AS negative_lead_time,
           unit_cost IS NULL AS missing_cost,
           part_id NOT IN (SELECT part_id FROM fact_sales) AS never_sold
    FROM dim_part),
sale_rules AS (
    SELECT sale_id AS id, part_code IS NULL AS orphan,
           line_total <> round(quantity::DECIMAL(25, 2) * unit_price, 2) AS wrong_line_total,
           sale_date > DATE '2025-12-31' AS future_date, quantity < 0 AS negative_quantity,
           unit_price <= 0 AS price_not_positive, unit_price < unit_cost AS below_cost,
           NOT active AS inactive_sold
    FROM fact_sales LEFT JOIN dim_part USING (part_id)),
checks AS (
    FROM part_rules UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    FROM sale_rules UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE id))))
SELECT rule_name, count(id) AS rows_checked, count(id) FILTER (broken) AS violations,
       min(id) FILTER (broken) AS first_id
FROM (SELECT unnest(['negative_lead_time', 'missing_cost', 'never_sold', 'orphan',
                     'wrong_line_total', 'future_date', 'negative_quantity', 'price_not_positive',
                     'below_cost', 'inactive_sold']) AS rule_name)
LEFT JOIN checks USING (rule_name)
GROUP BY rule_name
