-- How each post was edited.
WITH history AS (SELECT * FROM qa_post_history QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT ArchiveVersion AS archiveversion, PostId AS post_id, count(DISTINCT lower(RevisionGUID)) AS revisions,
       count(*) FILTER (WHERE PostHistoryTypeId = 4) AS title_edits,
       count(*) FILTER (WHERE PostHistoryTypeId = 5) AS body_edits,
       count(*) FILTER (WHERE PostHistoryTypeId = 6) AS tag_edits,
       count(DISTINCT UserId) AS editors,
       max(CreationDate) FILTER (WHERE PostHistoryTypeId IN (4, 5, 6)) AS last_edit
FROM history WHERE PostId IS NOT NULL GROUP BY 1, 2
