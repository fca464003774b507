SELECT * FROM (
    SELECT codigo AS part_code, count(*) AS batch_rows,
           (SELECT count(*) FROM dim_part WHERE dim_part.part_code = codigo) AS stored_rows,
           min(line_no) AS kept_line_no,
           count(DISTINCT [coalesce(descricao, ''), coalesce(categoria, ''),
                           coalesce(fornecedor, ''), coalesce(custo, '')]) AS variants
    FROM raw_parts
    WHERE codigo <> ''
    GROUP BY codigo)
WHERE batch_rows + stored_rows > 1
