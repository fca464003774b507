SELECT row_number() OVER (ORDER BY line_no) AS part_id, part_code, description, category, supplier,
       unit_cost, 7 AS lead_time_days, true AS active
FROM $loadable_parts
