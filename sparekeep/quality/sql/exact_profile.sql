WITH texts AS $extract_fields
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(txt) AS null_count,
       max(length(txt))::INT AS max_length, count(amount) AS number_count,
       count(as_date) AS date_count, count(DISTINCT txt) AS distinct_count
FROM texts LEFT JOIN $text_values USING (txt)
GROUP BY ALL
