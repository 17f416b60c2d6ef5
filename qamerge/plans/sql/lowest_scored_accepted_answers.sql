-- Q2: the 50 lowest-scored accepted answers to 'postgresql' questions, with author and preview.
SELECT q.ArchiveVersion AS archiveversion, a.Id AS answer_id, a.Score AS score, u.DisplayName AS user_name,
       u.Reputation AS reputation, a.CreationDate AS answer_date, q.Id AS question_id,
       CASE WHEN length(a.Body) > 100 THEN substring(a.Body, 1, 100) || '...' ELSE a.Body END AS body_preview
FROM posts q
JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
JOIN users u ON u.ArchiveVersion = a.ArchiveVersion AND u.Id = a.OwnerUserId
WHERE q.PostTypeId = 1 AND q.AcceptedAnswerId IS NOT NULL AND contains(q.Tags, '|postgresql|')
ORDER BY a.Score, q.ArchiveVersion, a.Id, q.Id
LIMIT 50
