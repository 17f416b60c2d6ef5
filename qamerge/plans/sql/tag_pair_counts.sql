-- Questions per unordered pair of different tags.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM qt a JOIN qt b ON a.ArchiveVersion = b.ArchiveVersion AND a.Id = b.Id AND a.tag < b.tag
GROUP BY 1, 2
