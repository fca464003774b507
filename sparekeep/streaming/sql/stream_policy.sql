WITH sales AS $trailing_window, parts AS (FROM dim_part)
SELECT part_id, total_value, abc_class, reorder_point FROM $unrounded_policy
