WITH sales AS $trailing_window
SELECT * FROM $dense_series
