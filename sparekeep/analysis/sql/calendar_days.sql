-- Every day from the first to the last of the enclosing statement's sales.
SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
FROM sales
