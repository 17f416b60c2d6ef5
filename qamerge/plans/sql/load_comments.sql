-- The merged Comments table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_comments)),
  km_users AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users)),
  km_posts AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts))
SELECT k.new_id AS id,
       r_postid.new_id AS postid,
       CAST(s.Score AS INTEGER) AS score,
       CAST(s.Text AS VARCHAR) AS text,
       CAST(s.CreationDate AS TIMESTAMP) AS creationdate,
       r_userid.new_id AS userid,
       CAST(s.UserDisplayName AS VARCHAR) AS userdisplayname
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN km_posts r_postid ON r_postid.ArchiveVersion = s.ArchiveVersion AND r_postid.Id = s.PostId
LEFT JOIN km_users r_userid ON r_userid.ArchiveVersion = s.ArchiveVersion AND r_userid.Id = s.UserId
