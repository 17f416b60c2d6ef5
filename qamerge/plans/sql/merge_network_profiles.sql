-- One row per person: profiles of one account are merged, with the rows that carry any of their ids.
, ids AS (
    SELECT u.*, row_number() OVER (ORDER BY ArchiveVersion, Id) AS new_id,
           CASE WHEN AccountId <> -1 THEN 'account ' || AccountId ELSE 'user ' || ArchiveVersion || ' ' || Id END AS person
    FROM users u
), named AS (
    SELECT *, first_value(new_id) OVER (PARTITION BY person ORDER BY Reputation DESC NULLS LAST, new_id) AS person_id FROM ids
), events AS (
    SELECT 'posts' AS kind, ArchiveVersion, OwnerUserId AS UserId FROM posts
    UNION ALL SELECT 'comments', ArchiveVersion, UserId FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_comments)
    UNION ALL SELECT 'badges', ArchiveVersion, UserId FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_badges)
    UNION ALL SELECT 'votes', ArchiveVersion, UserId FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_votes)
    UNION ALL SELECT 'history', ArchiveVersion, UserId FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_post_history)
), counts AS (
    SELECT n.person_id, count(*) FILTER (kind = 'posts') AS posts, count(*) FILTER (kind = 'comments') AS comments,
           count(*) FILTER (kind = 'badges') AS badges, count(*) FILTER (kind = 'votes') AS votes, count(*) FILTER (kind = 'history') AS history
    FROM events e JOIN named n ON n.ArchiveVersion = e.ArchiveVersion AND n.Id = e.UserId GROUP BY 1
), people AS (
    SELECT person_id, max(DisplayName) FILTER (new_id = person_id) AS displayname, count(*) AS profiles,
           list_sort(list(DISTINCT ArchiveVersion)) AS archives, CAST(sum(Reputation) AS BIGINT) AS reputation
    FROM named GROUP BY 1
)
SELECT p.person_id AS id, displayname, profiles, archives, reputation, coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
       coalesce(badges, 0) AS badges, coalesce(votes, 0) AS votes, coalesce(history, 0) AS history
FROM people p LEFT JOIN counts c USING (person_id)
