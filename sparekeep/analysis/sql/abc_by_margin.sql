WITH measures AS (
    SELECT part_id,
           sum(line_total)::DECIMAL(22, 2) AS total_value,
           round(sum(line_total) - sum(quantity) * unit_cost, 2)::DECIMAL(22, 2) AS margin,
           count(*) FILTER (quantity > 0) AS line_count
    FROM $trailing_window LEFT JOIN dim_part USING (part_id)
    GROUP BY part_id, unit_cost),
amounts(grp, id, amount) AS (
    SELECT 'value', part_id, total_value FROM measures
    UNION ALL SELECT 'margin', part_id, margin FROM measures WHERE margin IS NOT NULL
    UNION ALL SELECT 'frequency', part_id, line_count FROM measures),
curve AS $pareto_curve
SELECT *,
       (SELECT abc_class FROM curve WHERE id = part_id AND grp = 'value') AS value_class,
       (SELECT abc_class FROM curve WHERE id = part_id AND grp = 'margin') AS margin_class,
       (SELECT abc_class FROM curve WHERE id = part_id AND grp = 'frequency') AS frequency_class
FROM measures
