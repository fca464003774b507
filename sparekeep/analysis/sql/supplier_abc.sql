WITH suppliers AS (
    SELECT nullif(lower(trim(supplier, ' ')), '') AS supplier,
           count(*) AS part_count,
           sum(t.total_value)::DECIMAL(22, 2) AS total_value,
           first(part_id ORDER BY t.total_value DESC, part_id) AS top_part_id,
           max(t.total_value) AS top_part_value
    FROM $part_totals AS t LEFT JOIN dim_part USING (part_id)
    GROUP BY 1),
amounts AS (SELECT 0 AS grp, top_part_id AS id, total_value AS amount FROM suppliers)
SELECT suppliers.*, cumulative_pct, abc_class
FROM suppliers JOIN $pareto_curve ON id = top_part_id
