-- The valid sale lines of the enclosing statement's parts that fact_sales doesn't hold yet.
SELECT * EXCLUDE (copy_no)
FROM (SELECT *, row_number() OVER (PARTITION BY part_id, sale_date, quantity, unit_price, order_ref
                                   ORDER BY line_no) AS copy_no
      FROM $loadable_sales) AS fresh
WHERE copy_no > (
    SELECT count(*) FROM fact_sales
    WHERE part_id = fresh.part_id AND sale_date = fresh.sale_date AND quantity = fresh.quantity
      AND unit_price = fresh.unit_price AND order_ref IS NOT DISTINCT FROM fresh.order_ref)
