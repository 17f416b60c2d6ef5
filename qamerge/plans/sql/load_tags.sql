-- The merged Tags table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_tags QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_tags)),
  km_posts AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts))
SELECT k.new_id AS id,
       CAST(s.TagName AS VARCHAR) AS tagname,
       CAST(s.Count AS INTEGER) AS count,
       CAST(s.IsRequired AS BOOLEAN) AS isrequired,
       r_excerptpostid.new_id AS excerptpostid,
       r_wikipostid.new_id AS wikipostid,
       CAST(s.IsModeratorOnly AS BOOLEAN) AS ismoderatoronly
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN km_posts r_excerptpostid ON r_excerptpostid.ArchiveVersion = s.ArchiveVersion AND r_excerptpostid.Id = s.ExcerptPostId
LEFT JOIN km_posts r_wikipostid ON r_wikipostid.ArchiveVersion = s.ArchiveVersion AND r_wikipostid.Id = s.WikiPostId
