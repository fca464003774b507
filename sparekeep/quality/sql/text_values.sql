-- Each distinct txt of the enclosing statement's texts, read as an amount and as a date.
SELECT txt,
       regexp_full_match(txt, ' *-?[0-9]+(\.[0-9]+)? *') AS is_numeric,
       CASE WHEN is_numeric THEN TRY_CAST(round(
           TRY_CAST(regexp_extract(txt, '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30, 3)), 2)
           AS DECIMAL(12, 2)) END AS amount,
       CASE WHEN regexp_full_match(txt, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
             AND trim(txt) NOT LIKE '0000%'
            THEN TRY_CAST(trim(txt)[:10] AS DATE) END AS as_date
FROM (SELECT DISTINCT txt FROM texts WHERE txt <> '')
