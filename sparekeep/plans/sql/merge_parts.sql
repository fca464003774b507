WITH fresh AS $loadable_parts
SELECT *, 'absent' AS action FROM dim_part ANTI JOIN fresh USING (part_code)
UNION ALL
SELECT part_id, part_code, fresh.description, fresh.category, fresh.supplier, fresh.unit_cost,
       lead_time_days, active,
       if((kept.description, kept.category, kept.supplier, kept.unit_cost) IS DISTINCT FROM
          (fresh.description, fresh.category, fresh.supplier, fresh.unit_cost), 'updated', 'unchanged')
FROM dim_part AS kept JOIN fresh USING (part_code)
UNION ALL
SELECT (SELECT coalesce(max(part_id), 0) FROM dim_part) + row_number() OVER (ORDER BY line_no),
       part_code, description, category, supplier, unit_cost, 7, true, 'inserted'
FROM fresh ANTI JOIN dim_part USING (part_code)
