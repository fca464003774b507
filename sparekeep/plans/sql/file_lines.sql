-- The records of the counters' files, typed.
WITH records AS MATERIALIZED $parse_csv_records,
texts AS (SELECT unnest([date_text, quantity_text, price_text]) AS txt FROM records),
parsed AS MATERIALIZED $text_values
SELECT file_id, record_id, malformed, part_code, part_code IN (SELECT part_code FROM dim_part) AS known,
       d.as_date AS sale_date, q.amount AS quantity,
       TRY_CAST(round(q.amount::DECIMAL(25, 2) * p.amount, 2) AS DECIMAL(12, 2)) AS line_total
FROM records
LEFT JOIN parsed AS d ON d.txt = date_text
LEFT JOIN parsed AS q ON q.txt = quantity_text
LEFT JOIN parsed AS p ON p.txt = price_text
