, e AS (
    SELECT ArchiveVersion AS av, CreationDate AS d, OwnerUserId AS u, PostTypeId AS k FROM posts WHERE PostTypeId IN (1, 2)
    UNION ALL SELECT ArchiveVersion, CreationDate, UserId, 3 FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_comments)
    UNION ALL SELECT ArchiveVersion, CreationDate, NULL, 4 FROM (SELECT DISTINCT ON (ArchiveVersion, Id) * FROM qa_votes)
), dated AS (SELECT *, CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m FROM e)
SELECT CASE grouping_id(av, y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'archive' ELSE 'all' END AS level,
       av AS archiveversion, y AS year, m AS month,
       count(*) FILTER (k = 1) AS questions, count(*) FILTER (k = 2) AS answers,
       count(*) FILTER (k = 3) AS comments, count(*) FILTER (k = 4) AS votes,
       count(DISTINCT CASE WHEN u IS NOT NULL THEN av || ':' || u END) AS active_users
FROM dated GROUP BY ROLLUP (av, y, m)
