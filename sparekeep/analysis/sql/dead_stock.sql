SELECT part_id, part_code, supplier, unit_cost, active,
       max(sale_date) AS last_sale_date,
       (DATE '2025-12-31' - max(sale_date))::INT AS idle_days,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS past_value
FROM dim_part LEFT JOIN fact_sales USING (part_id)
WHERE part_id NOT IN (SELECT part_id FROM $trailing_window)
GROUP BY ALL
