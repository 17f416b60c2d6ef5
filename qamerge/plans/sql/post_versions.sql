-- Every version of each post: what was set last of each field, and until when it stood.
WITH h AS (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_post_history), v AS (
    SELECT ArchiveVersion, PostId, CreationDate, max_by(Text, Id) FILTER (PostHistoryTypeId IN (1, 4, 7)) AS title,
           max_by(Text, Id) FILTER (PostHistoryTypeId IN (2, 5, 8)) AS body, max_by(Text, Id) FILTER (PostHistoryTypeId IN (3, 6, 9)) AS tags
    FROM h WHERE PostHistoryTypeId BETWEEN 1 AND 9 AND PostId IS NOT NULL AND Text IS NOT NULL GROUP BY ALL
)
SELECT ArchiveVersion AS archiveversion, PostId AS post_id, CAST(row_number() OVER w AS INTEGER) AS version, CreationDate AS valid_from,
       lead(CreationDate) OVER w AS valid_to, last_value(title IGNORE NULLS) OVER w AS title,
       last_value(body IGNORE NULLS) OVER w AS body, last_value(tags IGNORE NULLS) OVER w AS tags
FROM v WINDOW w AS (PARTITION BY ArchiveVersion, PostId ORDER BY CreationDate)
