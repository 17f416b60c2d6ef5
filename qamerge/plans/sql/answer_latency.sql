-- Per (pair, question): hours to the accepted answer, the responder's reputation and the token count.
, q AS (
    SELECT * FROM posts
    WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL AND contains(Tags, '|postgresql|')
), tokens AS (
    SELECT unnest(CASE WHEN trim(Tags, '|') <> '' THEN string_split(trim(Tags, '|'), '|') END) AS tag2 FROM q
), pairs AS (
    SELECT 'postgresql' AS tag1, tag2, count(*) AS pair_count
    FROM tokens WHERE tag2 NOT IN ('postgresql', '', ' ', '  ')
    GROUP BY tag2 ORDER BY pair_count DESC, tag2 LIMIT 50
)
SELECT p.tag1, p.tag2, q.ArchiveVersion AS archiveversion, q.Id AS question_id, a.Id AS answer_id,
       a.OwnerUserId AS owneruserid, u.Reputation AS reputation,
       greatest(date_diff('microsecond', q.CreationDate, a.CreationDate) / 3600000000.0, 0.0) AS hours_to_answer,
       CAST(coalesce(len(CASE WHEN trim(q.Tags, '|') <> '' THEN string_split(trim(q.Tags, '|'), '|') END), 0) AS INTEGER) AS tag_rows
FROM q
JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
JOIN users u ON u.ArchiveVersion = a.ArchiveVersion AND u.Id = a.OwnerUserId
JOIN pairs p ON contains(q.Tags, '|' || p.tag2 || '|')
