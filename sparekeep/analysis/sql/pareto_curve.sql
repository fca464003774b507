-- Classifies the enclosing statement's amounts(grp, id, amount) within each grp.
SELECT grp, id, amount, place, running,
       (100 * running)::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_pct,
       CASE WHEN overall = 0 THEN 'C'
            WHEN 100 * running * sign(overall) <= 80 * abs(overall) THEN 'A'
            WHEN 100 * running * sign(overall) <= 95 * abs(overall) THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT *,
             row_number() OVER ranking AS place,
             sum(amount) OVER ranking AS running,
             sum(amount) OVER (PARTITION BY grp) AS overall
      FROM amounts
      WINDOW ranking AS (PARTITION BY grp ORDER BY amount DESC, id))
