SELECT abc_class,
       count(part_id) AS part_count,
       coalesce(sum(c.total_value), 0)::DECIMAL(22, 2) AS total_value,
       min(c.total_value) AS lowest_value,
       max(c.total_value) AS highest_value,
       100 * count(part_id) / nullif(sum(count(part_id)) OVER (), 0) AS part_pct,
       100 * coalesce(sum(c.total_value), 0) / nullif(sum(sum(c.total_value)) OVER (), 0) AS value_pct
FROM (VALUES ('A'), ('B'), ('C')) AS letters(abc_class)
LEFT JOIN $abc_classify AS c USING (abc_class)
GROUP BY abc_class
