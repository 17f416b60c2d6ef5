, votes AS (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_votes), e AS (
    SELECT ArchiveVersion AS av, ParentId AS q, CreationDate AS d, 1 AS k FROM posts WHERE PostTypeId = 2
    UNION ALL SELECT ArchiveVersion, PostId, CreationDate, 2 FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_comments)
    UNION ALL SELECT ArchiveVersion, PostId, CreationDate, 3 FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_post_history)
              WHERE PostHistoryTypeId BETWEEN 4 AND 6
    UNION ALL SELECT ArchiveVersion, PostId, CreationDate, 4 FROM votes WHERE VoteTypeId = 2
), b AS (
    SELECT v.* FROM votes v JOIN posts p ON p.ArchiveVersion = v.ArchiveVersion AND p.Id = v.PostId AND p.PostTypeId = 1
    WHERE v.VoteTypeId = 8 AND v.CreationDate IS NOT NULL
)
SELECT b.ArchiveVersion AS archiveversion, b.Id AS bounty_id, b.PostId AS question_id, any_value(b.BountyAmount) AS amount,
       any_value(b.CreationDate) AS started,
       count(*) FILTER (k = 1 AND d >= b.CreationDate) AS answers, count(*) FILTER (k = 2 AND d >= b.CreationDate) AS comments,
       count(*) FILTER (k = 3 AND d >= b.CreationDate) AS edits, count(*) FILTER (k = 4 AND d >= b.CreationDate) AS upvotes,
       count(*) FILTER (k = 1 AND d < b.CreationDate) AS answers_before, count(*) FILTER (k = 2 AND d < b.CreationDate) AS comments_before,
       count(*) FILTER (k = 3 AND d < b.CreationDate) AS edits_before, count(*) FILTER (k = 4 AND d < b.CreationDate) AS upvotes_before
FROM b LEFT JOIN e ON e.av = b.ArchiveVersion AND e.q = b.PostId
    AND d >= b.CreationDate - INTERVAL 7 DAY AND d < b.CreationDate + INTERVAL 7 DAY
GROUP BY 1, 2, 3
