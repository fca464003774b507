-- The valid sale lines of the enclosing statement's parts.
SELECT line_no, part_id, sale_date, quantity, unit_price, line_total, order_ref
FROM $conform_types JOIN parts USING (part_code)
WHERE sale_date IS NOT NULL AND line_total IS NOT NULL
