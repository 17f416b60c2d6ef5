-- The merged Posts table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_posts QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ORDER BY LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_posts)),
  km_users AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users))
SELECT s.Id AS originalid,
       s.ArchiveVersion AS archiveversion,
       k.new_id AS id,
       CAST(s.PostTypeId AS SMALLINT) AS posttypeid,
       CAST(s.CreationDate AS TIMESTAMP) AS creationdate,
       CAST(s.Score AS INTEGER) AS score,
       CAST(s.ViewCount AS INTEGER) AS viewcount,
       CAST(s.Body AS VARCHAR) AS body,
       r_owneruserid.new_id AS owneruserid,
       CAST(s.LastActivityDate AS TIMESTAMP) AS lastactivitydate,
       CAST(s.Title AS VARCHAR) AS title,
       CAST(s.Tags AS VARCHAR) AS tags,
       CAST(s.AnswerCount AS INTEGER) AS answercount,
       CAST(s.CommentCount AS INTEGER) AS commentcount,
       CAST(s.ContentLicense AS VARCHAR) AS contentlicense,
       r_parentid.new_id AS parentid,
       r_lasteditoruserid.new_id AS lasteditoruserid,
       CAST(s.LastEditDate AS TIMESTAMP) AS lasteditdate,
       r_acceptedanswerid.new_id AS acceptedanswerid,
       CAST(s.ClosedDate AS TIMESTAMP) AS closeddate,
       CAST(s.LastEditorDisplayName AS VARCHAR) AS lasteditordisplayname,
       CAST(s.CommunityOwnedDate AS TIMESTAMP) AS communityowneddate,
       CAST(s.FavoriteCount AS INTEGER) AS favoritecount,
       CAST(s.OwnerDisplayName AS VARCHAR) AS ownerdisplayname
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
LEFT JOIN km_users r_owneruserid ON r_owneruserid.ArchiveVersion = s.ArchiveVersion AND r_owneruserid.Id = s.OwnerUserId
LEFT JOIN km_self r_parentid ON r_parentid.ArchiveVersion = s.ArchiveVersion AND r_parentid.Id = s.ParentId
LEFT JOIN km_users r_lasteditoruserid ON r_lasteditoruserid.ArchiveVersion = s.ArchiveVersion AND r_lasteditoruserid.Id = s.LastEditorUserId
LEFT JOIN km_self r_acceptedanswerid ON r_acceptedanswerid.ArchiveVersion = s.ArchiveVersion AND r_acceptedanswerid.Id = s.AcceptedAnswerId
