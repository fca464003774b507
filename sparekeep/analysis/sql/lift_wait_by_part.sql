WITH waits AS (
    SELECT part_id, count(*) AS wait_count, count(*) - count(ended) AS open_waits,
           coalesce(sum(seconds), 0)::BIGINT AS wait_seconds
    FROM $stage_spells
    WHERE stage = 'waiting' AND part_id IS NOT NULL
    GROUP BY part_id)
SELECT waits.*, row_number() OVER (ORDER BY wait_seconds DESC, part_id) AS wait_rank, abc_class
FROM waits LEFT JOIN $abc_classify USING (part_id)
