-- The merged posts table, as the clustered layout must return it unchanged.
, km_p AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id
           FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts)),
km_u AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id
         FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users))
SELECT k.new_id AS id, p.Id AS originalid, p.ArchiveVersion AS archiveversion, p.PostTypeId AS posttypeid,
       o.new_id AS owneruserid, acc.new_id AS acceptedanswerid, p.CreationDate AS creationdate, p.Score AS score,
       p.Tags AS tags
FROM posts p
JOIN km_p k ON k.ArchiveVersion = p.ArchiveVersion AND k.Id = p.Id
LEFT JOIN km_u o ON o.ArchiveVersion = p.ArchiveVersion AND o.Id = p.OwnerUserId
LEFT JOIN km_p acc ON acc.ArchiveVersion = p.ArchiveVersion AND acc.Id = p.AcceptedAnswerId
