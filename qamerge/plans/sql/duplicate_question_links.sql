-- Duplicate links with both titles.
, links AS (SELECT * FROM qa_post_links QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT l.ArchiveVersion AS archiveversion, l.PostId AS post_id, l.RelatedPostId AS related_post_id,
       any_value(d.Title) AS duplicate_title, any_value(c.Title) AS canonical_title, min(l.CreationDate) AS linked_at
FROM links l
JOIN posts d ON d.ArchiveVersion = l.ArchiveVersion AND d.Id = l.PostId
JOIN posts c ON c.ArchiveVersion = l.ArchiveVersion AND c.Id = l.RelatedPostId
WHERE l.LinkTypeId = 3 AND l.PostId <> l.RelatedPostId
GROUP BY 1, 2, 3
