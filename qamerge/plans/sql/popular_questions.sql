-- The 50 most viewed questions with answers present.
SELECT q.ArchiveVersion AS archiveversion, q.Id AS question_id, q.Title AS title, q.ViewCount AS view_count,
       q.Score AS score,
       (SELECT count(*) FROM posts a WHERE a.PostTypeId = 2 AND a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id) AS answers,
       q.AcceptedAnswerId IS NOT NULL AS accepted
FROM posts q WHERE q.PostTypeId = 1
ORDER BY q.ViewCount DESC NULLS LAST, q.Score DESC, q.ArchiveVersion, q.Id
LIMIT 50
