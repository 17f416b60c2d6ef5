-- Monthly active contributors per archive.
, comments AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
, ev AS (
    SELECT ArchiveVersion, date_trunc('month', CreationDate)::DATE AS month, OwnerUserId AS uid, 1 AS p, 0 AS c FROM posts
    UNION ALL
    SELECT ArchiveVersion, date_trunc('month', CreationDate)::DATE, UserId, 0, 1 FROM comments
)
SELECT ArchiveVersion AS archiveversion, month, count(DISTINCT uid) AS active_users, sum(p)::BIGINT AS posts,
       sum(c)::BIGINT AS comments
FROM ev WHERE month IS NOT NULL GROUP BY 1, 2
