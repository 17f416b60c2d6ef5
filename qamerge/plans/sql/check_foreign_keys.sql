-- Raw references with no target in the same archive, for the fifteen declared keys.
SELECT * FROM (
SELECT DISTINCT 'badges' AS child_table, 'userid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.UserId AS missing_id FROM qa_badges c WHERE c.UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.UserId)
UNION ALL
SELECT DISTINCT 'comments' AS child_table, 'userid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.UserId AS missing_id FROM qa_comments c WHERE c.UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.UserId)
UNION ALL
SELECT DISTINCT 'posthistory' AS child_table, 'userid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.UserId AS missing_id FROM qa_post_history c WHERE c.UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.UserId)
UNION ALL
SELECT DISTINCT 'posts' AS child_table, 'owneruserid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.OwnerUserId AS missing_id FROM posts c WHERE c.OwnerUserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.OwnerUserId)
UNION ALL
SELECT DISTINCT 'posts' AS child_table, 'lasteditoruserid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.LastEditorUserId AS missing_id FROM posts c WHERE c.LastEditorUserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.LastEditorUserId)
UNION ALL
SELECT DISTINCT 'votes' AS child_table, 'userid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.UserId AS missing_id FROM qa_votes c WHERE c.UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.UserId)
UNION ALL
SELECT DISTINCT 'comments' AS child_table, 'postid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.PostId AS missing_id FROM qa_comments c WHERE c.PostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.PostId)
UNION ALL
SELECT DISTINCT 'posthistory' AS child_table, 'postid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.PostId AS missing_id FROM qa_post_history c WHERE c.PostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.PostId)
UNION ALL
SELECT DISTINCT 'postlinks' AS child_table, 'postid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.PostId AS missing_id FROM qa_post_links c WHERE c.PostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.PostId)
UNION ALL
SELECT DISTINCT 'postlinks' AS child_table, 'relatedpostid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.RelatedPostId AS missing_id FROM qa_post_links c WHERE c.RelatedPostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.RelatedPostId)
UNION ALL
SELECT DISTINCT 'posts' AS child_table, 'parentid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.ParentId AS missing_id FROM posts c WHERE c.ParentId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.ParentId)
UNION ALL
SELECT DISTINCT 'posts' AS child_table, 'acceptedanswerid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.AcceptedAnswerId AS missing_id FROM posts c WHERE c.AcceptedAnswerId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.AcceptedAnswerId)
UNION ALL
SELECT DISTINCT 'tags' AS child_table, 'excerptpostid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.ExcerptPostId AS missing_id FROM qa_tags c WHERE c.ExcerptPostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.ExcerptPostId)
UNION ALL
SELECT DISTINCT 'tags' AS child_table, 'wikipostid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.WikiPostId AS missing_id FROM qa_tags c WHERE c.WikiPostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.WikiPostId)
UNION ALL
SELECT DISTINCT 'votes' AS child_table, 'postid' AS fk_column, c.ArchiveVersion AS archiveversion, c.Id AS child_id, c.PostId AS missing_id FROM qa_votes c WHERE c.PostId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ArchiveVersion = c.ArchiveVersion AND p.Id = c.PostId)
) WHERE true
