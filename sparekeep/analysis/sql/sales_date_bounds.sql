SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM $trailing_window
