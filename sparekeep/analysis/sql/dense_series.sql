-- The enclosing statement's sales as one quantity per sold part and calendar day.
SELECT part_id, sale_date, coalesce(sum(quantity), 0)::DECIMAL(22, 2) AS quantity
FROM (SELECT part_id, unnest((SELECT list(sale_date) FROM $calendar_days)) AS sale_date
      FROM (SELECT DISTINCT part_id FROM sales))
LEFT JOIN sales USING (part_id, sale_date)
GROUP BY part_id, sale_date
