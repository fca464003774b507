SELECT 'raw_parts' AS table_name, line_no, column_name, nullif(txt, '') AS txt
FROM raw_parts
UNPIVOT INCLUDE NULLS (txt FOR column_name IN (codigo, descricao, categoria, fornecedor, custo))
UNION ALL
SELECT 'raw_sales', line_no, column_name, nullif(txt, '')
FROM raw_sales
UNPIVOT INCLUDE NULLS (txt FOR column_name IN (codigo_peca, data_venda, quantidade, valor_unit, num_os))
