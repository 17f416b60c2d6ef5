-- Per tag: questions without any answer present, and the oldest.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
SELECT qt.tag, count(*) AS unanswered, min(q.CreationDate) AS oldest
FROM qt JOIN posts q ON q.ArchiveVersion = qt.ArchiveVersion AND q.Id = qt.Id
WHERE NOT EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id)
GROUP BY qt.tag
