WITH parts AS MATERIALIZED $load_parts,
sales AS MATERIALIZED (FROM $loadable_sales WHERE sale_date >= DATE '2026-06-30' - 365)
SELECT part_id, part_code, policy.* EXCLUDE (part_id)
FROM $rounded_policy AS policy JOIN parts USING (part_id)
