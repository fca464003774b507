WITH texts AS (SELECT unnest([data_venda, quantidade, valor_unit]) AS txt FROM raw_sales),
parsed AS MATERIALIZED $text_values
SELECT line_no, nullif(codigo_peca, '') AS part_code, nullif(num_os, '') AS order_ref,
       d.as_date AS sale_date, q.amount AS quantity, p.amount AS unit_price,
       TRY_CAST(round(q.amount::DECIMAL(25, 2) * p.amount, 2) AS DECIMAL(12, 2)) AS line_total
FROM raw_sales
LEFT JOIN parsed AS d ON d.txt = data_venda
LEFT JOIN parsed AS q ON q.txt = quantidade
LEFT JOIN parsed AS p ON p.txt = valor_unit
