SELECT *, date_trunc('second', event_time) AS began,
       lead(began) OVER (PARTITION BY order_ref ORDER BY event_time, event_id) AS ended,
       date_diff('second', began, ended) AS seconds
FROM (SELECT DISTINCT * FROM lift_events)
WHERE order_ref IS NOT NULL AND stage IS NOT NULL AND event_time IS NOT NULL
