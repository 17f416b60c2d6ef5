-- Latest body revision per post and whether it equals the stored body.
, history AS (SELECT * FROM qa_post_history QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
, latest AS (
    SELECT * FROM history WHERE PostHistoryTypeId IN (2, 5) AND PostId IS NOT NULL AND Text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, PostId ORDER BY CreationDate DESC NULLS LAST, Id DESC) = 1
)
SELECT l.ArchiveVersion AS archiveversion, l.PostId AS post_id, l.Id AS revision_id, l.CreationDate AS revision_date,
       l.Text AS revision_text, l.Text = p.Body AS matches_body
FROM latest l LEFT JOIN posts p ON p.ArchiveVersion = l.ArchiveVersion AND p.Id = l.PostId
