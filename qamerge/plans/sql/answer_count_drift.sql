-- Questions whose stored answer count differs from the answers present.
, act AS (
    SELECT ArchiveVersion, ParentId, count(*) AS n FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1, 2
)
SELECT q.ArchiveVersion AS archiveversion, q.Id AS question_id, coalesce(q.AnswerCount, 0) AS stored,
       coalesce(act.n, 0) AS actual
FROM posts q LEFT JOIN act ON act.ArchiveVersion = q.ArchiveVersion AND act.ParentId = q.Id
WHERE q.PostTypeId = 1 AND coalesce(q.AnswerCount, 0) <> coalesce(act.n, 0)
