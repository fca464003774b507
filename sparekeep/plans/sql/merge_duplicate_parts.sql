WITH members AS MATERIALIZED $duplicate_part_groups,
earlier AS MATERIALIZED $inventory_policy,
later AS MATERIALIZED (
    WITH parts AS (FROM dim_part),
    sales AS MATERIALIZED (
        SELECT coalesce(group_id, part_id) AS part_id, sale_date, quantity, line_total
        FROM $trailing_window LEFT JOIN members USING (part_id))
    FROM $rounded_policy),
originals AS (
    SELECT *, coalesce(group_id, part_id) AS survivor_id FROM members FULL JOIN earlier USING (part_id))
SELECT o.part_id, survivor_id,
       (SELECT count(*) FROM fact_sales WHERE part_id = o.part_id AND part_id <> survivor_id)
           AS moved_lines,
       o.total_value AS old_value, later.total_value AS new_value,
       o.abc_class AS old_class, later.abc_class AS new_class,
       o.reorder_point AS old_reorder_point, later.reorder_point AS new_reorder_point,
       o.abc_class IS DISTINCT FROM later.abc_class AS class_changed
FROM originals AS o LEFT JOIN later ON later.part_id = survivor_id
WHERE group_id IS NOT NULL OR class_changed
