SELECT line_no, nullif(codigo_peca, '') AS part_code, nullif(data_venda, '') AS date_text,
       nullif(quantidade, '') AS quantity_text, nullif(valor_unit, '') AS price_text,
       nullif(num_os, '') AS order_ref
FROM raw_sales
