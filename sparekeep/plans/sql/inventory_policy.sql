WITH sales AS $trailing_window, parts AS (FROM dim_part)
SELECT * FROM $rounded_policy
