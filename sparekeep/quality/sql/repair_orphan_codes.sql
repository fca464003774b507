WITH orphans AS (
    SELECT codigo_peca AS orphan_code, count(*) AS line_count,
           ltrim(upper(regexp_replace(codigo_peca, '[^A-Za-z0-9]', '', 'g')), '0') AS typed
    FROM raw_sales
    ANTI JOIN dim_part ON part_code = codigo_peca
    ANTI JOIN raw_parts ON codigo = codigo_peca
    WHERE codigo_peca <> ''
    GROUP BY codigo_peca),
folded AS MATERIALIZED (
    SELECT part_id, ltrim(upper(regexp_replace(part_code, '[^A-Za-z0-9]', '', 'g')), '0') AS fold
    FROM dim_part),
nearest AS (
    SELECT orphan_code, part_id, levenshtein(typed, fold)::INT AS distance
    FROM orphans JOIN folded ON levenshtein(typed, fold) <= 1
    WHERE typed <> '' AND fold <> ''
    QUALIFY distance = min(distance) OVER (PARTITION BY orphan_code))
SELECT orphan_code, line_count, distance, count(part_id) AS candidate_count,
       min(part_id) AS suggested_part_id
FROM orphans LEFT JOIN nearest USING (orphan_code)
GROUP BY ALL
