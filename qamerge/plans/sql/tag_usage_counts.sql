-- Questions per (archive, tag) beside the stored tag count.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag_name
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
), counted AS (
    SELECT ArchiveVersion AS archiveversion, tag_name, count(*) AS questions FROM qt GROUP BY 1, 2
), stored AS (
    SELECT ArchiveVersion AS archiveversion, TagName AS tag_name, max(Count) AS stored_count
    FROM (SELECT DISTINCT * FROM qa_tags) GROUP BY 1, 2
)
SELECT coalesce(c.archiveversion, s.archiveversion) AS archiveversion, coalesce(c.tag_name, s.tag_name) AS tag_name,
       coalesce(c.questions, 0) AS questions, s.stored_count
FROM counted c FULL JOIN stored s ON c.archiveversion = s.archiveversion AND c.tag_name = s.tag_name
