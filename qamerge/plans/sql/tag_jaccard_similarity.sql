-- Jaccard similarity of question sets of tags sharing a question.
, qt AS (
    SELECT DISTINCT ArchiveVersion, Id, t AS tag
    FROM (SELECT ArchiveVersion, Id, unnest(string_split(trim(Tags, '|'), '|')) AS t FROM posts
          WHERE PostTypeId = 1 AND trim(Tags, '|') <> '')
    WHERE trim(t) <> ''
)
, n AS (SELECT tag, count(*) AS n FROM qt GROUP BY 1)
, pc AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared
    FROM qt a JOIN qt b ON a.ArchiveVersion = b.ArchiveVersion AND a.Id = b.Id AND a.tag < b.tag
    GROUP BY 1, 2
)
SELECT tag_a, tag_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM pc JOIN n na ON na.tag = tag_a JOIN n nb ON nb.tag = tag_b
