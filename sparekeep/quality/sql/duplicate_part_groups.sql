WITH RECURSIVE signs AS (
    SELECT part_id, unnest(['code', 'description']) AS kind,
           unnest([upper(regexp_replace(part_code, '[^A-Za-z0-9]', '', 'g')),
                   lower(trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' '))]) AS txt
    FROM dim_part),
links AS (
    SELECT one.part_id, other.part_id AS twin_id
    FROM signs AS one JOIN signs AS other USING (kind, txt)
    WHERE txt <> '' AND one.part_id <> other.part_id),
reach(part_id, relative_id) AS (
    SELECT part_id, part_id FROM links
    UNION
    SELECT reach.part_id, twin_id FROM reach JOIN links ON links.part_id = relative_id)
SELECT part_id, group_id, group_size,
       coalesce(total_value, 0) AS part_value,
       (sum(part_value) OVER (PARTITION BY group_id))::DECIMAL(22, 2) AS group_value
FROM (SELECT part_id, min(relative_id) AS group_id, count(*) AS group_size FROM reach GROUP BY 1)
LEFT JOIN $part_totals USING (part_id)
