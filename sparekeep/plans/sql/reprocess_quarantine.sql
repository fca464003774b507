WITH parts AS (FROM dim_part),
first_time AS MATERIALIZED $loadable_sales,
codes AS (
    SELECT part_code, part_id FROM $merge_parts
    UNION ALL
    SELECT orphan_code, suggested_part_id FROM $repair_orphan_codes
    WHERE distance = 0 AND candidate_count = 1),
retried AS MATERIALIZED (
    SELECT line_no, part_id, dates.sale_date, quantity, unit_price, line_total, order_ref,
           row_number() OVER (PARTITION BY part_id, dates.sale_date, quantity, unit_price, order_ref
                              ORDER BY line_no) AS copy_no
    FROM $conform_types JOIN $parse_sale_dates AS dates USING (line_no)
    LEFT JOIN codes USING (part_code) ANTI JOIN first_time USING (line_no)),
claims AS (
    SELECT *, 1 AS unclaimed FROM fact_sales UNION ALL BY NAME SELECT *, -1 AS unclaimed FROM first_time),
judged AS (
    SELECT *, CASE WHEN part_id IS NULL THEN 'unknown_code'
                   WHEN sale_date IS NULL OR line_total IS NULL THEN 'invalid'
                   WHEN copy_no <= (
                       SELECT sum(unclaimed) FROM claims
                       WHERE part_id = r.part_id AND sale_date = r.sale_date AND quantity = r.quantity
                         AND unit_price = r.unit_price AND order_ref IS NOT DISTINCT FROM r.order_ref)
                   THEN 'already_stored' ELSE 'loaded' END AS outcome
    FROM retried AS r),
loaded AS (
    SELECT line_no,
           (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + (SELECT count(*) FROM $unstored_sales)
               + row_number() OVER (ORDER BY line_no) AS sale_id,
           sale_date, quantity, line_total
    FROM judged WHERE outcome = 'loaded')
SELECT line_no, outcome, part_id, loaded.* EXCLUDE (line_no) FROM judged LEFT JOIN loaded USING (line_no)
