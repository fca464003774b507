WITH priced AS (
    SELECT abc_class, service_level, part_id,
           safety_stock * unit_cost AS safety,
           (reorder_point - safety_stock) * unit_cost AS lead_demand
    FROM $reorder_points_by_service_level
    JOIN $abc_classify USING (part_id)
    LEFT JOIN dim_part USING (part_id))
SELECT abc_class, service_level,
       count(safety) AS priced_parts,
       count(part_id) - count(safety) AS unpriced_parts,
       coalesce(sum(safety), 0) AS safety_value,
       coalesce(sum(lead_demand), 0) AS lead_demand_value
FROM (SELECT abc_class, unnest([90, 95, 99]) AS service_level
      FROM (VALUES ('A'), ('B'), ('C')) AS letters(abc_class))
LEFT JOIN priced USING (abc_class, service_level)
GROUP BY ALL
