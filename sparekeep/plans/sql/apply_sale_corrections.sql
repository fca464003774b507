WITH parts AS (FROM dim_part),
usable AS MATERIALIZED $loadable_sales,
fresh AS (
    SELECT *, row_number() OVER (PARTITION BY part_id, sale_date, order_ref ORDER BY line_no) AS turn
    FROM $unstored_sales),
stale AS (
    SELECT *, row_number() OVER (PARTITION BY part_id, sale_date, order_ref ORDER BY sale_id) AS turn
    FROM (SELECT *, row_number() OVER (PARTITION BY part_id, sale_date, quantity, unit_price, order_ref
                                       ORDER BY sale_id) AS copy_no
          FROM fact_sales WHERE sale_date BETWEEN DATE '2025-12-18' AND DATE '2026-06-30') AS kept
    WHERE copy_no > (
        SELECT count(*) FROM usable
        WHERE part_id = kept.part_id AND sale_date = kept.sale_date AND quantity = kept.quantity
          AND unit_price = kept.unit_price AND order_ref IS NOT DISTINCT FROM kept.order_ref))
SELECT coalesce(s.sale_id, (SELECT coalesce(max(sale_id), 0) FROM fact_sales)
           + row_number() OVER (PARTITION BY s.sale_id IS NULL ORDER BY line_no)) AS sale_id,
       CASE WHEN s.sale_id IS NULL THEN 'inserted' WHEN line_no IS NULL THEN 'voided'
            ELSE 'corrected' END AS action,
       line_no, coalesce(s.part_id, f.part_id) AS part_id,
       coalesce(s.sale_date, f.sale_date) AS sale_date, coalesce(s.order_ref, f.order_ref) AS order_ref,
       s.quantity AS old_quantity, s.unit_price AS old_unit_price, s.line_total AS old_line_total,
       f.quantity AS new_quantity, f.unit_price AS new_unit_price, f.line_total AS new_line_total
FROM stale AS s FULL JOIN fresh AS f
  ON s.part_id = f.part_id AND s.sale_date = f.sale_date AND s.turn = f.turn
 AND s.order_ref IS NOT DISTINCT FROM f.order_ref
