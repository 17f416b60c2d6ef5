-- Awards per badge name, class and kind.
WITH badges AS (SELECT * FROM qa_badges QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT Name AS name, Class AS class, TagBased AS tagbased, count(*) AS awards,
       count(DISTINCT (ArchiveVersion, UserId)) AS users, min(Date) AS first_award, max(Date) AS last_award
FROM badges GROUP BY 1, 2, 3
