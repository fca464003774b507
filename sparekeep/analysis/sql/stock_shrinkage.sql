WITH final_counts AS (
    FROM stock_counts
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count_id = max(count_id) OVER (PARTITION BY part_id, counted_on)),
spans AS (
    SELECT *, lag(counted_on) OVER part AS since, lag(counted_quantity) OVER part AS opening
    FROM final_counts
    WINDOW part AS (PARTITION BY part_id ORDER BY counted_on)),
checks AS (
    SELECT part_id, opening - counted_quantity
           + (SELECT coalesce(sum(quantity), 0) FROM deliveries
              WHERE part_id = spans.part_id AND received_on > since AND received_on <= counted_on)
           - (SELECT coalesce(sum(quantity), 0) FROM fact_sales
              WHERE part_id = spans.part_id AND sale_date > since AND sale_date <= counted_on) AS missing
    FROM spans
    WHERE since IS NOT NULL)
SELECT part_id, count(*) AS counts_checked, count(*) FILTER (missing = 0) AS counts_right,
       sum(missing)::DECIMAL(22, 2) AS missing_quantity,
       sum(abs(missing))::DECIMAL(22, 2) AS absolute_error,
       round(sum(missing) * unit_cost, 2)::DECIMAL(22, 2) AS missing_value
FROM checks LEFT JOIN dim_part USING (part_id)
GROUP BY part_id, unit_cost
