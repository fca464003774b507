WITH lines AS $file_lines,
headers AS (
    SELECT file_id, bool_or(unclosed) AS cut_off,
           count(DISTINCT content) FILTER (NOT unclosed AND content IN
               ('CODIGO_PECA', 'DATA', 'QUANTIDADE', 'VALOR_UNIT', 'NUM_OS')) = 5 AS complete
    FROM $record_fields WHERE is_header GROUP BY file_id)
SELECT file_id,
       CASE WHEN NOT complete THEN 'missing_column'
            WHEN cut_off OR bool_or(malformed) THEN 'malformed'
            WHEN bool_or(known AND (sale_date IS NULL OR line_total IS NULL)) THEN 'invalid'
            ELSE 'loaded' END AS status,
       count(record_id) AS record_count,
       if(status = 'loaded', count(*) FILTER (known), 0) AS loaded_rows,
       if(status = 'loaded', coalesce(sum(line_total) FILTER (known), 0), 0)::DECIMAL(22, 2)
           AS loaded_value
FROM headers LEFT JOIN lines USING (file_id)
GROUP BY file_id, complete, cut_off
