WITH pieces AS MATERIALIZED (
    SELECT workshop_id, midnight::DATE AS work_date, order_ref, stage,
           greatest(began, midnight) AS since, least(ended, midnight + INTERVAL 1 DAY) AS till
    FROM (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight
          FROM $stage_spells
          WHERE stage IN ('working', 'waiting') AND seconds > 0 AND workshop_id IS NOT NULL)),
crowded AS (
    SELECT *, date_diff('second', since, till) AS seconds,
           (SELECT count(*) FROM pieces AS other
            WHERE other.workshop_id = piece.workshop_id AND other.work_date = piece.work_date
              AND other.since <= piece.since AND piece.since < other.till) AS cars
    FROM pieces AS piece)
SELECT workshop_id, work_date,
       sum(if(stage = 'working', seconds, 0))::BIGINT AS working_seconds,
       sum(if(stage = 'waiting', seconds, 0))::BIGINT AS waiting_seconds,
       count(DISTINCT order_ref) AS order_count,
       max(cars) AS peak_cars
FROM crowded
GROUP BY workshop_id, work_date
