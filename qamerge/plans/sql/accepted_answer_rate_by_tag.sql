-- Per tag: questions and those whose accepted answer exists.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
SELECT qt.tag, count(*) AS questions, count(a.Id) AS accepted, count(a.Id) / count(*) AS accept_rate
FROM qt JOIN posts q ON q.ArchiveVersion = qt.ArchiveVersion AND q.Id = qt.Id
LEFT JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
GROUP BY qt.tag
