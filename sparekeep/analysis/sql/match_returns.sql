WITH matched AS (
    SELECT back.sale_id AS return_id, back.part_id, -back.quantity AS returned_quantity,
           sale.sale_id AS original_id, (back.sale_date - sale.sale_date)::INT AS days_to_return,
           sale.quantity AS sold
    FROM (FROM fact_sales WHERE quantity < 0) AS back
    LEFT JOIN (FROM fact_sales WHERE quantity > 0) AS sale
      ON sale.part_id = back.part_id AND sale.order_ref = back.order_ref
     AND sale.sale_date <= back.sale_date
    QUALIFY row_number() OVER (
        PARTITION BY back.sale_id ORDER BY sale.sale_date DESC, sale.sale_id DESC) = 1)
SELECT * EXCLUDE (sold),
       sum(returned_quantity) OVER (PARTITION BY original_id) > sold AS over_returned
FROM matched
