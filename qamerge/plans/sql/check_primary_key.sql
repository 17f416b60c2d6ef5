-- Natural keys occurring in more than one raw row, with distinct versions among them.
SELECT 'qa_users' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_users) AS versions FROM qa_users GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_posts' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_posts) AS versions FROM qa_posts GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_tags' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_tags) AS versions FROM qa_tags GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_badges' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_badges) AS versions FROM qa_badges GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_comments' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_comments) AS versions FROM qa_comments GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_votes' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_votes) AS versions FROM qa_votes GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_post_links' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_post_links) AS versions FROM qa_post_links GROUP BY ArchiveVersion, Id HAVING count(*) > 1
UNION ALL
SELECT 'qa_post_history' AS table_name, ArchiveVersion AS archiveversion, Id AS id, count(*) AS copies, count(DISTINCT qa_post_history) AS versions FROM qa_post_history GROUP BY ArchiveVersion, Id HAVING count(*) > 1
