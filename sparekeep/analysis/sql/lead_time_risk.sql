WITH policy AS MATERIALIZED $label_parts,
timed AS (
    SELECT part_id, nullif(lower(trim(supplier, ' ')), '') AS name, received_on - ordered_on AS days
    FROM deliveries WHERE received_on >= ordered_on),
choices AS (
    SELECT part_id, 1 AS choice, 'own' AS basis, count(*) AS delivery_count,
           avg(days) AS mean_days, stddev_samp(days) AS std_days
    FROM timed GROUP BY part_id HAVING count(*) >= 3
    UNION ALL
    SELECT dim_part.part_id, 2, 'supplier', count(*), avg(days), stddev_samp(days)
    FROM dim_part JOIN timed ON name = lower(trim(supplier, ' '))
    GROUP BY dim_part.part_id HAVING count(*) >= 3
    UNION ALL
    SELECT part_id, 3, 'policy', 0, if(lead_time_days < 0, NULL, coalesce(lead_time_days, 7)), 0
    FROM policy LEFT JOIN dim_part USING (part_id))
SELECT choices.* EXCLUDE (choice), policy.reorder_point AS policy_reorder_point,
       mean_daily_demand * mean_days + 1.65 * sqrt(
           mean_days * std_daily_demand ** 2 + mean_daily_demand ** 2 * std_days ** 2) AS reorder_point
FROM choices JOIN policy USING (part_id)
QUALIFY choice = min(choice) OVER (PARTITION BY part_id)
