SELECT table_name, column_name, count(line_no) AS row_count,
       count(line_no) - count(txt) AS null_count,
       min(line_no) FILTER (txt IS NULL) AS first_line_no,
       null_count = 0 AS passed
FROM (VALUES ('raw_parts', 'codigo'), ('raw_parts', 'descricao'),
             ('raw_sales', 'codigo_peca'), ('raw_sales', 'data_venda'),
             ('raw_sales', 'quantidade'), ('raw_sales', 'valor_unit')) AS t(table_name, column_name)
LEFT JOIN $extract_fields USING (table_name, column_name)
GROUP BY table_name, column_name
