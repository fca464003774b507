WITH totals AS $part_totals,
amounts AS (SELECT 0 AS grp, part_id AS id, total_value AS amount FROM totals)
SELECT totals.*, place AS value_rank, running::DECIMAL(22, 2) AS running_value,
       cumulative_pct, abc_class
FROM totals JOIN $pareto_curve ON id = part_id
