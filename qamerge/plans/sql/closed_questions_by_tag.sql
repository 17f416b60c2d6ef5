-- Per tag and year: questions asked and closed.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
SELECT qt.tag, CAST(year(q.CreationDate) AS INTEGER) AS year, count(*) AS questions,
       count(q.ClosedDate) AS closed, count(q.ClosedDate) / count(*) AS closed_share
FROM qt JOIN posts q ON q.ArchiveVersion = qt.ArchiveVersion AND q.Id = qt.Id
GROUP BY 1, 2
