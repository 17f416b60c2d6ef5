-- The merged PostLinks table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_post_links QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_post_links)),
  km_posts AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts))
SELECT k.new_id AS id,
       CAST(s.CreationDate AS TIMESTAMP) AS creationdate,
       r_postid.new_id AS postid,
       r_relatedpostid.new_id AS relatedpostid,
       CAST(s.LinkTypeId AS SMALLINT) AS linktypeid
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN km_posts r_postid ON r_postid.ArchiveVersion = s.ArchiveVersion AND r_postid.Id = s.PostId
LEFT JOIN km_posts r_relatedpostid ON r_relatedpostid.ArchiveVersion = s.ArchiveVersion AND r_relatedpostid.Id = s.RelatedPostId
