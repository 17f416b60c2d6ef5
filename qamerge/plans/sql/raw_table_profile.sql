-- Rows, distinct rows, distinct natural keys and archives per raw table.
SELECT 'qa_users' AS table_name, (SELECT count(*) FROM qa_users) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_users)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users)) AS distinct_keys, (SELECT count(DISTINCT ArchiveVersion) FROM qa_users) AS archives
UNION ALL SELECT 'qa_posts', (SELECT count(*) FROM qa_posts), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_posts)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_posts)
UNION ALL SELECT 'qa_tags', (SELECT count(*) FROM qa_tags), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_tags)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_tags)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_tags)
UNION ALL SELECT 'qa_badges', (SELECT count(*) FROM qa_badges), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_badges)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_badges)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_badges)
UNION ALL SELECT 'qa_comments', (SELECT count(*) FROM qa_comments), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_comments)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_comments)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_comments)
UNION ALL SELECT 'qa_votes', (SELECT count(*) FROM qa_votes), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_votes)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_votes)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_votes)
UNION ALL SELECT 'qa_post_links', (SELECT count(*) FROM qa_post_links), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_post_links)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_post_links)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_post_links)
UNION ALL SELECT 'qa_post_history', (SELECT count(*) FROM qa_post_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM qa_post_history)), (SELECT count(*) FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_post_history)), (SELECT count(DISTINCT ArchiveVersion) FROM qa_post_history)
