WITH members AS $order_members,
pairs AS (
    SELECT order_ref, [one.part_id, other.part_id] AS ids
    FROM members AS one JOIN members AS other USING (order_ref)
    WHERE one.part_id < other.part_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= 5),
triples AS (
    SELECT order_ref, list_append(ids, part_id) AS ids
    FROM pairs JOIN members USING (order_ref)
    WHERE part_id > pairs.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY pairs.ids, part_id) >= 5),
kits AS (
    SELECT ids FROM triples
    UNION ALL
    SELECT list_append(ids, part_id) FROM triples JOIN members USING (order_ref)
    WHERE part_id > ids[-1])
SELECT array_to_string(ids, ',') AS kit, len(ids)::INT AS kit_size, count(*) AS order_count
FROM kits
GROUP BY ids
HAVING count(*) >= 5
