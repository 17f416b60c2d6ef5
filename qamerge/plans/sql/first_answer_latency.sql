-- Per answered question: answers present, the first one and hours until it.
, a AS (
    SELECT ArchiveVersion, ParentId, Id, CreationDate,
           count(*) OVER (PARTITION BY ArchiveVersion, ParentId) AS answers,
           row_number() OVER (PARTITION BY ArchiveVersion, ParentId ORDER BY CreationDate, Id) AS rn
    FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL
)
SELECT q.ArchiveVersion AS archiveversion, q.Id AS question_id, a.answers, a.Id AS first_answer_id,
       date_diff('microsecond', q.CreationDate, a.CreationDate) / 3600000000.0 AS hours_to_first_answer
FROM posts q JOIN a ON a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id AND a.rn = 1
WHERE q.PostTypeId = 1
