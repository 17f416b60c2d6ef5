-- Per tag, the ten users with most accepted answers on its questions.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
, acc AS (
    SELECT qt.tag, a.ArchiveVersion AS archiveversion, a.OwnerUserId AS user_id, count(DISTINCT a.Id) AS accepted
    FROM qt JOIN posts q ON q.ArchiveVersion = qt.ArchiveVersion AND q.Id = qt.Id
    JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
    WHERE a.OwnerUserId IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT tag, rank, archiveversion, user_id, accepted FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY accepted DESC, archiveversion, user_id) AS INTEGER) AS rank
    FROM acc) WHERE rank <= 10
