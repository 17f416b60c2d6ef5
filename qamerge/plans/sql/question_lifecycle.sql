-- One timeline row per question.
, comments AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT q.ArchiveVersion AS archiveversion, q.Id AS question_id, q.CreationDate AS created,
       (SELECT min(a.CreationDate) FROM posts a WHERE a.PostTypeId = 2 AND a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id) AS first_answer,
       acc.CreationDate AS accepted_answer,
       (SELECT min(c.CreationDate) FROM comments c WHERE c.ArchiveVersion = q.ArchiveVersion AND c.PostId = q.Id) AS first_comment,
       q.ClosedDate AS closed, q.LastActivityDate AS last_activity
FROM posts q
LEFT JOIN posts acc ON acc.ArchiveVersion = q.ArchiveVersion AND acc.Id = q.AcceptedAnswerId AND acc.PostTypeId = 2
WHERE q.PostTypeId = 1
