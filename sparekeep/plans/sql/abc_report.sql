WITH sales AS $trailing_window, parts AS (FROM dim_part),
policy AS MATERIALIZED $unrounded_policy,
listed AS (
    SELECT abc_class,
           (row_number() OVER (PARTITION BY abc_class ORDER BY total_value DESC, part_id))::INT AS place,
           concat('| ', part_code, ' | ', description, format(' | R$ {:,.2f} |', total_value)) AS cells,
           concat(format(' {:.1f}%', round_even(round(cumulative_pct * 10, 9), 0) / 10), ' | ',
                  format('{:.1f} un', round_even(round(reorder_point * 10, 9), 0) / 10), ' |') AS figures
    FROM policy LEFT JOIN dim_part USING (part_id)),
summary AS (
    SELECT ['2025-12-31', '365', format('R$ {:,.2f}', sum(total_value)),
            (count(*) FILTER (abc_class = 'A'))::VARCHAR,
            (count(*) FILTER (abc_class = 'B'))::VARCHAR,
            (count(*) FILTER (abc_class = 'C'))::VARCHAR] AS facts
    FROM policy HAVING count(*) > 0)
SELECT 'summary' AS section, unnest([1, 2, 3, 4, 5, 6]) AS position, unnest(facts) AS line FROM summary
UNION ALL SELECT 'class_a', place, cells || figures FROM listed WHERE abc_class = 'A' AND place <= 20
UNION ALL SELECT 'class_c', place, cells FROM listed WHERE abc_class = 'C' AND place <= 30
