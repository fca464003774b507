WITH earlier AS MATERIALIZED $inventory_policy,
later AS MATERIALIZED (
    WITH parts AS MATERIALIZED $merge_parts,
    sales AS MATERIALIZED (
        FROM (FROM fact_sales UNION ALL BY NAME FROM $unstored_sales)
        WHERE sale_date >= DATE '2026-06-30' - 365)
    FROM $rounded_policy)
SELECT part_id, part_code, earlier.abc_class AS old_class, later.abc_class AS new_class,
       earlier.reorder_point AS old_reorder_point, later.reorder_point AS new_reorder_point,
       CASE WHEN old_class IS NULL THEN 'entered'
            WHEN new_class IS NULL THEN 'left'
            WHEN old_class = new_class THEN 'same'
            ELSE 'reclassed' END AS movement
FROM earlier FULL JOIN later USING (part_id) LEFT JOIN $merge_parts USING (part_id)
