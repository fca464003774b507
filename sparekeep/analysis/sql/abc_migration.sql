WITH amounts AS (
    SELECT year(sale_date) AS grp, part_id AS id, sum(line_total) AS amount
    FROM fact_sales GROUP BY ALL),
curve AS $pareto_curve
SELECT coalesce(earlier.abc_class, 'none') AS old_class,
       coalesce(later.abc_class, 'none') AS new_class,
       count(*) AS part_count,
       coalesce(sum(earlier.amount), 0)::DECIMAL(22, 2) AS old_value,
       coalesce(sum(later.amount), 0)::DECIMAL(22, 2) AS new_value
FROM (FROM curve WHERE grp = 2024) AS earlier
FULL JOIN (FROM curve WHERE grp = 2025) AS later USING (id)
GROUP BY ALL
