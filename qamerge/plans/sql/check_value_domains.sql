-- Raw values over their declared length, and malformed UUIDs.
SELECT * FROM (
SELECT 'badges' AS table_name, 'name' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Name FROM qa_badges) WHERE length(Name) > 50
UNION ALL
SELECT 'comments' AS table_name, 'text' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Text FROM qa_comments) WHERE length(Text) > 600
UNION ALL
SELECT 'comments' AS table_name, 'userdisplayname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, UserDisplayName FROM qa_comments) WHERE length(UserDisplayName) > 30
UNION ALL
SELECT 'posthistory' AS table_name, 'comment' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Comment FROM qa_post_history) WHERE length(Comment) > 400
UNION ALL
SELECT 'posthistory' AS table_name, 'userdisplayname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, UserDisplayName FROM qa_post_history) WHERE length(UserDisplayName) > 40
UNION ALL
SELECT 'posts' AS table_name, 'title' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Title FROM posts) WHERE length(Title) > 250
UNION ALL
SELECT 'posts' AS table_name, 'tags' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Tags FROM posts) WHERE length(Tags) > 250
UNION ALL
SELECT 'posts' AS table_name, 'ownerdisplayname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, OwnerDisplayName FROM posts) WHERE length(OwnerDisplayName) > 40
UNION ALL
SELECT 'posts' AS table_name, 'lasteditordisplayname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, LastEditorDisplayName FROM posts) WHERE length(LastEditorDisplayName) > 40
UNION ALL
SELECT 'tags' AS table_name, 'tagname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, TagName FROM qa_tags) WHERE length(TagName) > 35
UNION ALL
SELECT 'users' AS table_name, 'displayname' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, DisplayName FROM users) WHERE length(DisplayName) > 40
UNION ALL
SELECT 'users' AS table_name, 'websiteurl' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, WebsiteUrl FROM users) WHERE length(WebsiteUrl) > 200
UNION ALL
SELECT 'users' AS table_name, 'location' AS column_name, 'length' AS violation, count(*) AS violations FROM (SELECT DISTINCT ArchiveVersion, Id, Location FROM users) WHERE length(Location) > 100
UNION ALL
SELECT 'posthistory', 'revisionguid', 'uuid', count(*) FROM (SELECT DISTINCT ArchiveVersion, Id, RevisionGUID FROM qa_post_history) WHERE RevisionGUID IS NOT NULL AND NOT regexp_full_match(RevisionGUID, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
) WHERE violations > 0
