-- One activity profile per user.
, comments AS (SELECT * FROM qa_comments QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1), badges AS (SELECT * FROM qa_badges QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1), votes AS (SELECT * FROM qa_votes QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT u.ArchiveVersion AS archiveversion, u.Id AS user_id,
  (SELECT count(*) FROM posts p WHERE p.ArchiveVersion = u.ArchiveVersion AND p.OwnerUserId = u.Id AND p.PostTypeId = 1) AS questions,
  (SELECT count(*) FROM posts p WHERE p.ArchiveVersion = u.ArchiveVersion AND p.OwnerUserId = u.Id AND p.PostTypeId = 2) AS answers,
  (SELECT count(*) FROM posts p WHERE p.ArchiveVersion = u.ArchiveVersion AND p.OwnerUserId = u.Id AND p.PostTypeId = 2
      AND EXISTS (SELECT 1 FROM posts q WHERE q.PostTypeId = 1 AND q.ArchiveVersion = p.ArchiveVersion AND q.AcceptedAnswerId = p.Id)) AS accepted_answers,
  (SELECT count(*) FROM comments c WHERE c.ArchiveVersion = u.ArchiveVersion AND c.UserId = u.Id) AS comments,
  (SELECT count(*) FROM badges b WHERE b.ArchiveVersion = u.ArchiveVersion AND b.UserId = u.Id) AS badges,
  (SELECT count(*) FROM votes v WHERE v.ArchiveVersion = u.ArchiveVersion AND v.UserId = u.Id) AS votes_cast,
  (SELECT min(ts) FROM (SELECT CreationDate AS ts FROM posts p WHERE p.ArchiveVersion = u.ArchiveVersion AND p.OwnerUserId = u.Id
                        UNION ALL SELECT CreationDate FROM comments c WHERE c.ArchiveVersion = u.ArchiveVersion AND c.UserId = u.Id)) AS first_activity,
  (SELECT max(ts) FROM (SELECT CreationDate AS ts FROM posts p WHERE p.ArchiveVersion = u.ArchiveVersion AND p.OwnerUserId = u.Id
                        UNION ALL SELECT CreationDate FROM comments c WHERE c.ArchiveVersion = u.ArchiveVersion AND c.UserId = u.Id)) AS last_activity
FROM users u
