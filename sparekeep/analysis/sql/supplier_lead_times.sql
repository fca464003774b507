WITH lines AS (
    SELECT nullif(lower(trim(supplier, ' ')), '') AS supplier, received_on,
           CASE WHEN received_on >= ordered_on THEN (received_on - ordered_on)::INT END AS days
    FROM deliveries)
SELECT supplier,
       count(*) - count(received_on) AS open_lines,
       count(received_on) - count(days) AS bad_lines,
       count(days) AS timed_lines,
       avg(days) AS mean_days,
       stddev_samp(days) AS std_days,
       list(days ORDER BY days NULLS LAST)[(50 * count(days) + 99) // 100] AS median_days,
       list(days ORDER BY days NULLS LAST)[(95 * count(days) + 99) // 100] AS p95_days,
       avg((days > 7)::INT) AS over_default
FROM lines
GROUP BY supplier
