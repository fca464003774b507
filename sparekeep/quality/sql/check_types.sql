WITH texts AS $extract_fields
SELECT table_name, line_no, column_name, txt AS raw_text,
       CASE WHEN column_name = 'data_venda' THEN 'not_a_date'
            WHEN is_numeric THEN 'overflow'
            ELSE 'not_a_number' END AS problem
FROM texts JOIN $text_values USING (txt)
WHERE column_name = 'data_venda' AND as_date IS NULL
   OR column_name IN ('custo', 'quantidade', 'valor_unit') AND amount IS NULL
UNION ALL
SELECT 'raw_sales', line_no, 'line_total', NULL, 'overflow'
FROM $conform_types
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NULL
