WITH fields AS MATERIALIZED $record_fields,
headers AS (
    SELECT file_id, field_no,
           CASE WHEN field_no = min(field_no) OVER (PARTITION BY file_id, content) AND NOT unclosed
                THEN content END AS name
    FROM fields WHERE is_header),
bound AS (
    SELECT record_id, file_id, name, content,
           bool_or(unclosed OR headers.field_no IS NULL) OVER (PARTITION BY record_id) AS malformed
    FROM fields LEFT JOIN headers USING (file_id, field_no)
    WHERE NOT is_header)
SELECT record_id, file_id,
       max(content) FILTER (name = 'CODIGO_PECA' AND NOT malformed) AS part_code,
       max(content) FILTER (name = 'DATA' AND NOT malformed) AS date_text,
       max(content) FILTER (name = 'QUANTIDADE' AND NOT malformed) AS quantity_text,
       max(content) FILTER (name = 'VALOR_UNIT' AND NOT malformed) AS price_text,
       max(content) FILTER (name = 'NUM_OS' AND NOT malformed) AS order_ref,
       malformed
FROM bound
GROUP BY record_id, file_id, malformed
