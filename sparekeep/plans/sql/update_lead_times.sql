WITH timed AS (
    SELECT part_id, supplier, received_on - ordered_on AS days
    FROM deliveries WHERE received_on >= ordered_on),
own AS (SELECT part_id, floor(avg(days) + 0.5)::INT AS days, count(*) AS n FROM timed GROUP BY 1),
shared AS (SELECT supplier, floor(avg(days) + 0.5)::INT AS days, count(*) AS n FROM timed GROUP BY 1)
SELECT part_id, dim_part.lead_time_days AS old_lead_time_days,
       coalesce(own.days, shared.days, dim_part.lead_time_days) AS lead_time_days,
       CASE WHEN own.n > 0 THEN 'own' WHEN shared.n > 0 THEN 'supplier' ELSE 'kept' END AS basis,
       coalesce(own.n, shared.n, 0) AS delivery_count
FROM dim_part LEFT JOIN own USING (part_id) LEFT JOIN shared USING (supplier)
