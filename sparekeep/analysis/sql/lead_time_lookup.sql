SELECT totals.*, coalesce(lead_time_days, 7) AS lead_time_days
FROM $part_totals AS totals LEFT JOIN dim_part USING (part_id)
