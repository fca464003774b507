-- Each record's fields, found by cutting at the commas that an even number of quotes precedes.
WITH records AS (
    SELECT record_id, file_id, record_id = min(record_id) OVER (PARTITION BY file_id) AS is_header,
           if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) AS txt
    FROM csv_records),
pieces AS (
    SELECT record_id, file_id, is_header, unnest(string_split(txt, ',')) AS piece,
           generate_subscripts(string_split(txt, ','), 1) AS piece_no
    FROM records WHERE is_header OR txt <> ''),
counted AS (
    SELECT *, length(piece) - length(replace(piece, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY record_id ORDER BY piece_no) - quotes) % 2 = 0 AS opens
    FROM pieces),
fields AS (
    SELECT record_id, file_id, is_header, field_no, sum(quotes) % 2 = 1 AS unclosed,
           string_agg(piece, ',' ORDER BY piece_no) AS written
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_id ORDER BY piece_no) AS field_no
          FROM counted)
    GROUP BY ALL)
SELECT *, nullif(if(written LIKE '"%', replace(written[2:-2], '""', '"'), written), '') AS content
FROM fields
