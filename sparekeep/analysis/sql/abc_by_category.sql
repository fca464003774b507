WITH amounts AS (
    SELECT category AS grp, part_id AS id, total_value AS amount
    FROM $part_totals LEFT JOIN dim_part USING (part_id))
SELECT id AS part_id, grp AS category, amount AS total_value, place AS category_rank,
       cumulative_pct, abc_class
FROM $pareto_curve
