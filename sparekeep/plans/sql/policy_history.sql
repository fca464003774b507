WITH windows AS MATERIALIZED (
    SELECT as_of, part_id, sale_date, sum(quantity) AS quantity, sum(line_total) AS amount
    FROM (SELECT last_day(make_date(2025, range, 1)) AS as_of FROM range(1, 13))
    JOIN fact_sales ON sale_date BETWEEN as_of - 365 AND as_of
    GROUP BY ALL),
amounts AS (SELECT as_of AS grp, part_id AS id, sum(amount) AS amount FROM windows GROUP BY ALL),
calendars AS (
    SELECT as_of, generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) AS days
    FROM windows GROUP BY as_of),
stats AS (
    SELECT as_of, part_id, avg(coalesce(quantity, 0)) AS mean,
           coalesce(stddev_samp(coalesce(quantity, 0)), 0) AS std
    FROM (SELECT as_of, id AS part_id, unnest(days)::DATE AS sale_date
          FROM amounts JOIN calendars ON as_of = grp)
    LEFT JOIN windows USING (as_of, part_id, sale_date)
    GROUP BY ALL),
timed AS (
    SELECT stats.*, coalesce(lead_time_days, 7) AS lead_time
    FROM stats LEFT JOIN dim_part USING (part_id))
SELECT as_of, part_id, amount::DECIMAL(22, 2) AS total_value, abc_class,
       CASE WHEN lead_time >= 0 THEN mean * lead_time + 1.65 * std * sqrt(lead_time) END
           AS reorder_point
FROM timed JOIN $pareto_curve ON grp = as_of AND id = part_id
