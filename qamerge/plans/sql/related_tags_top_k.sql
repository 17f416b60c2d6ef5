-- For every tag, its ten most frequent companions.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
, pc AS (
    SELECT a.tag, b.tag AS related, count(*) AS questions
    FROM qt a JOIN qt b ON a.ArchiveVersion = b.ArchiveVersion AND a.Id = b.Id AND a.tag <> b.tag
    GROUP BY 1, 2
)
SELECT * FROM (
    SELECT tag, related, questions,
           CAST(row_number() OVER (PARTITION BY tag ORDER BY questions DESC, related) AS INTEGER) AS rank
    FROM pc) WHERE rank <= 10
