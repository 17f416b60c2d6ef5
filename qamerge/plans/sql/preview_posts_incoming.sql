, i AS (
    SELECT * FROM qa_posts_incoming
    QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST) = 1
), j AS (
    SELECT p.ArchiveVersion AS av, p.Id AS pid, i AS new, p AS old FROM posts p JOIN i ON i.ArchiveVersion = p.ArchiveVersion AND i.Id = p.Id
    WHERE coalesce(i.LastActivityDate, '-infinity') > coalesce(p.LastActivityDate, '-infinity')
       OR (i.LastActivityDate IS NOT DISTINCT FROM p.LastActivityDate AND i.Score > p.Score)
), f AS (
    SELECT av, count(*) OVER (PARTITION BY av) AS updated, to_json(old) AS o, to_json(new) AS n FROM j
), cells AS (
    SELECT av, updated, unnest(json_keys(o)) AS field, o, n FROM f
), v AS (
    SELECT av, updated, field, json_extract_string(o, '$."' || field || '"') AS x, json_extract_string(n, '$."' || field || '"') AS y FROM cells
)
SELECT av AS archiveversion, lower(field) AS field, any_value(updated) AS updated, count(*) FILTER (x IS NULL AND y IS NOT NULL) AS filled,
       count(*) FILTER (x IS NOT NULL AND y IS NULL) AS cleared, count(*) FILTER (x <> y) AS changed
FROM v GROUP BY 1, 2 HAVING filled + cleared + changed > 0
