-- Posts whose stored comment count differs from the comments present.
, comments AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
, act AS (SELECT ArchiveVersion, PostId, count(*) AS n FROM comments WHERE PostId IS NOT NULL GROUP BY 1, 2)
SELECT p.ArchiveVersion AS archiveversion, p.Id AS post_id, p.CommentCount AS stored, coalesce(act.n, 0) AS actual
FROM posts p LEFT JOIN act ON act.ArchiveVersion = p.ArchiveVersion AND act.PostId = p.Id
WHERE p.CommentCount IS DISTINCT FROM coalesce(act.n, 0)
