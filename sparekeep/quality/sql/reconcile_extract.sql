WITH parts AS (FROM dim_part),
fresh AS (
    SELECT part_id, sale_date, count(*) AS n, sum(quantity) AS q, sum(line_total) AS v
    FROM $loadable_sales GROUP BY ALL),
kept AS (
    SELECT part_id, sale_date, count(*) AS n, sum(quantity) AS q, sum(line_total) AS v
    FROM fact_sales GROUP BY ALL)
SELECT part_id, sale_date,
       coalesce(fresh.n, 0) AS extract_lines, coalesce(kept.n, 0) AS stored_lines,
       coalesce(fresh.q, 0)::DECIMAL(22, 2) AS extract_quantity,
       coalesce(kept.q, 0)::DECIMAL(22, 2) AS stored_quantity,
       coalesce(fresh.v, 0)::DECIMAL(22, 2) AS extract_value,
       coalesce(kept.v, 0)::DECIMAL(22, 2) AS stored_value,
       CASE WHEN kept.n IS NULL THEN 'only_extract'
            WHEN fresh.n IS NULL THEN 'only_stored'
            ELSE 'different' END AS status
FROM fresh FULL JOIN kept USING (part_id, sale_date)
WHERE sale_date BETWEEN DATE '2025-12-18' AND DATE '2025-12-31'
  AND (fresh.n, fresh.q, fresh.v) IS DISTINCT FROM (kept.n, kept.q, kept.v)
