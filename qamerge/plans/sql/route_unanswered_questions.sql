-- Per open question without an answer, the five users with most accepted answers on its tags.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(Tags, '|')) AS tag FROM posts WHERE PostTypeId = 1)
    WHERE trim(tag) <> ''
), answers AS (
    SELECT qt.ArchiveVersion, qt.tag, a.OwnerUserId AS user_id, count(*) AS n
    FROM qt JOIN posts q USING (ArchiveVersion, Id)
    JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
    JOIN users u ON u.ArchiveVersion = a.ArchiveVersion AND u.Id = a.OwnerUserId
    GROUP BY ALL
), summed AS (
    SELECT q.ArchiveVersion AS archiveversion, q.Id AS question_id, e.user_id, CAST(sum(e.n) AS BIGINT) AS experience
    FROM posts q JOIN qt USING (ArchiveVersion, Id) JOIN answers e ON e.ArchiveVersion = qt.ArchiveVersion AND e.tag = qt.tag
    WHERE q.PostTypeId = 1 AND q.ClosedDate IS NULL AND e.user_id IS DISTINCT FROM q.OwnerUserId
      AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id)
    GROUP BY ALL
)
SELECT archiveversion, question_id,
       CAST(row_number() OVER (PARTITION BY archiveversion, question_id ORDER BY experience DESC, user_id) AS INTEGER) AS rank,
       user_id, experience
FROM summed QUALIFY rank <= 5
