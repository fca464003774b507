SELECT codigo AS part_code, line_no, nullif(descricao, '') AS description,
       nullif(categoria, '') AS category, nullif(fornecedor, '') AS supplier,
       nullif(custo, '') AS cost_text
FROM raw_parts
WHERE codigo <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY codigo)
