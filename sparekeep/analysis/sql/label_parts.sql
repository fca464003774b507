WITH sales AS $trailing_window, parts AS (FROM dim_part)
SELECT policy.*, part_code, description
FROM $unrounded_policy AS policy LEFT JOIN parts USING (part_id)
