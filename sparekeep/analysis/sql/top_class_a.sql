SELECT * EXCLUDE (part_code, description),
       (row_number() OVER (ORDER BY total_value DESC, part_id))::INT AS "position",
       part_code, description
FROM $label_parts
WHERE abc_class = 'A'
QUALIFY "position" <= 20
