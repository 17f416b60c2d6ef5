-- The merged Users table: new dense ids and references rewritten within each archive.
WITH
  src AS (SELECT * FROM qa_users QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id ORDER BY LastAccessDate DESC NULLS LAST, Reputation DESC NULLS LAST) = 1),
  km_self AS (SELECT ArchiveVersion, Id, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id FROM (SELECT DISTINCT ArchiveVersion, Id FROM qa_users))
SELECT s.Id AS originalid,
       s.ArchiveVersion AS archiveversion,
       k.new_id AS id,
       CAST(s.Reputation AS INTEGER) AS reputation,
       CAST(s.CreationDate AS TIMESTAMP) AS creationdate,
       CAST(s.DisplayName AS VARCHAR) AS displayname,
       CAST(s.LastAccessDate AS TIMESTAMP) AS lastaccessdate,
       CAST(s.WebsiteUrl AS VARCHAR) AS websiteurl,
       CAST(s.Location AS VARCHAR) AS location,
       CAST(s.AboutMe AS VARCHAR) AS aboutme,
       CAST(s.Views AS INTEGER) AS views,
       CAST(s.UpVotes AS INTEGER) AS upvotes,
       CAST(s.DownVotes AS INTEGER) AS downvotes,
       CAST(s.AccountId AS BIGINT) AS accountid
FROM src s JOIN km_self k ON k.ArchiveVersion = s.ArchiveVersion AND k.Id = s.Id
