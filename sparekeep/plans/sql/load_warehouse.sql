WITH parts AS MATERIALIZED $load_parts,
lines AS (
    SELECT 'dim_part' AS table_name, line_no,
           CASE WHEN coalesce(codigo, '') = '' THEN 'rejected'
                WHEN line_no > min(line_no) OVER (PARTITION BY codigo) THEN 'repeated'
                WHEN codigo IN (SELECT part_code FROM parts) THEN 'loaded'
                ELSE 'rejected' END AS outcome
    FROM raw_parts
    UNION ALL
    SELECT 'fact_sales', line_no,
           CASE WHEN line_no IN (SELECT line_no FROM $loadable_sales) THEN 'loaded'
                WHEN codigo_peca IN (SELECT part_code FROM parts) THEN 'rejected'
                ELSE 'unknown_code' END
    FROM raw_sales)
SELECT table_name, outcome, count(line_no) AS row_count
FROM (VALUES ('dim_part', 'loaded'), ('dim_part', 'repeated'), ('dim_part', 'rejected'),
             ('fact_sales', 'loaded'), ('fact_sales', 'unknown_code'), ('fact_sales', 'rejected'))
     AS t(table_name, outcome)
LEFT JOIN lines USING (table_name, outcome)
GROUP BY ALL
