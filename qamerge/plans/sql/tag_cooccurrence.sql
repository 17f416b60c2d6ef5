-- Tokens beside the anchor tag 'postgresql' on questions with an accepted answer id, top 50.
, q AS (
    SELECT * FROM posts
    WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL AND contains(Tags, '|postgresql|')
), tokens AS (
    SELECT unnest(CASE WHEN trim(Tags, '|') <> '' THEN string_split(trim(Tags, '|'), '|') END) AS tag2 FROM q
)
SELECT 'postgresql' AS tag1, tag2, count(*) AS pair_count
FROM tokens
WHERE tag2 NOT IN ('postgresql', '', ' ', '  ')
GROUP BY tag2
ORDER BY pair_count DESC, tag2
LIMIT 50
