WITH days AS (
    SELECT line_no,
           regexp_replace(trim(data_venda, ' '), ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', '') AS txt
    FROM raw_sales),
shaped AS (
    SELECT line_no, txt,
           CASE WHEN regexp_full_match(txt, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN regexp_full_match(txt, '\d\d/\d\d/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(txt, '\d\d/\d\d/\d\d') THEN 'short_year' END AS shape,
           CASE shape WHEN 'iso' THEN txt
                      WHEN 'day_first' THEN concat_ws('-', txt[7:10], txt[4:5], txt[1:2])
                      WHEN 'short_year' THEN concat_ws('-', '20' || txt[7:8], txt[1:2], txt[4:5])
           END AS iso,
           CASE WHEN iso NOT LIKE '0000%' THEN TRY_CAST(iso AS DATE) END AS sale_date
    FROM days)
SELECT line_no,
       CASE WHEN sale_date IS NOT NULL THEN shape WHEN txt <> '' THEN 'invalid' ELSE 'missing' END
           AS layout,
       sale_date
FROM shaped
