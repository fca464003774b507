WITH RECURSIVE links AS (
    SELECT part_id, companion_id FROM $shared_orders
    WHERE shared_orders >= 3 AND 10 * shared_orders >= greatest(part_orders, companion_orders)),
reach(part_id, relative_id) AS (
    SELECT part_id, part_id FROM links
    UNION
    SELECT reach.part_id, companion_id FROM reach JOIN links ON links.part_id = relative_id)
SELECT part_id, min(relative_id) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.part_id = reach.part_id) AS link_count
FROM reach
GROUP BY part_id
