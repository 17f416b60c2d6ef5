-- Network accounts with profiles on at least two archives.
SELECT AccountId AS accountid, count(*) AS profiles, list_sort(list(DISTINCT ArchiveVersion)) AS archives,
       sum(Reputation)::BIGINT AS total_reputation, min(CreationDate) AS first_created
FROM users WHERE AccountId IS NOT NULL AND AccountId <> -1
GROUP BY 1 HAVING count(DISTINCT ArchiveVersion) >= 2
