-- Dense new ids for users and posts, archive 1 first.
WITH
  u AS (SELECT DISTINCT ArchiveVersion, Id FROM qa_users),
  p AS (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts)
SELECT 'users' AS table_name, ArchiveVersion AS archiveversion, Id AS originalid, row_number() OVER (ORDER BY ArchiveVersion, Id) AS id FROM u
UNION ALL
SELECT 'posts', ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) FROM p
