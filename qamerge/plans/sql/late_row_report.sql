-- Answers and comments dated before their parent post.
, comments AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
, ch AS (
    SELECT 'posts' AS child_table, ArchiveVersion, Id, ParentId AS parent_id, CreationDate AS child_date FROM posts
    WHERE PostTypeId = 2 AND ParentId IS NOT NULL
    UNION ALL
    SELECT 'comments', ArchiveVersion, Id, PostId, CreationDate FROM comments WHERE PostId IS NOT NULL
)
SELECT ch.child_table, ch.ArchiveVersion AS archiveversion, ch.Id AS id, ch.parent_id, ch.child_date,
       p.CreationDate AS parent_date, date_diff('microsecond', ch.child_date, p.CreationDate) / 3600000000.0 AS lead_hours
FROM ch JOIN posts p ON p.ArchiveVersion = ch.ArchiveVersion AND p.Id = ch.parent_id
WHERE ch.child_date < p.CreationDate
