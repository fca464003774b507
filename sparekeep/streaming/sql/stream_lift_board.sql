SELECT order_ref, stage, workshop_id, event_time AS stage_since,
       CASE WHEN stage = 'waiting' THEN part_id END AS awaited_part_id,
       count(*) OVER (PARTITION BY order_ref) AS event_count,
       coalesce(sum(seconds) FILTER (stage = 'waiting') OVER (PARTITION BY order_ref), 0)::BIGINT
           AS wait_seconds
FROM $stage_spells
QUALIFY ended IS NULL
