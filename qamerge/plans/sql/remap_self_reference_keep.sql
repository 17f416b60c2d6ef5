-- Parent and accepted-answer ids rewritten to new post ids, keeping the raw value when unmatched.
, km AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id
         FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts))
SELECT k.new_id AS id, p.Id AS originalid, p.ArchiveVersion AS archiveversion,
       coalesce(par.new_id, p.ParentId) AS parentid, coalesce(acc.new_id, p.AcceptedAnswerId) AS acceptedanswerid
FROM posts p
JOIN km k ON k.ArchiveVersion = p.ArchiveVersion AND k.Id = p.Id
LEFT JOIN km par ON par.ArchiveVersion = p.ArchiveVersion AND par.Id = p.ParentId
LEFT JOIN km acc ON acc.ArchiveVersion = p.ArchiveVersion AND acc.Id = p.AcceptedAnswerId
