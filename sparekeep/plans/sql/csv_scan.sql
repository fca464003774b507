SELECT * EXCLUDE (line_no), NULL::VARCHAR AS defect FROM $map_columns
