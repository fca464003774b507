WITH parts AS (FROM dim_part),
sales AS MATERIALIZED (
    FROM (SELECT part_id, sale_date, quantity, line_total, 'stored' AS feed FROM fact_sales
          UNION ALL
          SELECT part_id, sale_date, quantity, line_total, 'stream' FROM $unstored_sales
          UNION ALL
          SELECT part_id, sale_date, quantity, line_total, 'file'
          FROM $file_lines JOIN parts USING (part_code) JOIN $strict_file_load USING (file_id)
          WHERE status = 'loaded')
    WHERE sale_date >= DATE '2026-07-21' - 365),
origins AS (
    SELECT part_id, count(*) FILTER (feed = 'stored') AS stored_lines,
           count(*) FILTER (feed = 'stream') AS stream_lines,
           count(*) FILTER (feed = 'file') AS file_lines
    FROM sales GROUP BY part_id)
SELECT origins.*, total_quantity, total_value, abc_class, reorder_point
FROM origins JOIN $rounded_policy USING (part_id)
