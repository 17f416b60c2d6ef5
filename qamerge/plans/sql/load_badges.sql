-- The merged Badges table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_badges QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_badges)),
  km_users AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users))
SELECT k.new_id AS id,
       r_userid.new_id AS userid,
       CAST(s.Name AS VARCHAR) AS name,
       CAST(s.Date AS TIMESTAMP) AS date,
       CAST(s.Class AS SMALLINT) AS class,
       CAST(s.TagBased AS BOOLEAN) AS tagbased
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN km_users r_userid ON r_userid.ArchiveVersion = s.ArchiveVersion AND r_userid.Id = s.UserId
