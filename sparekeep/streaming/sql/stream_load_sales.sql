WITH parts AS (FROM dim_part)
SELECT * FROM $loadable_sales
