WITH parts AS (FROM dim_part)
SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY line_no)
           AS sale_id,
       * EXCLUDE (line_no)
FROM $loadable_sales
