-- Monthly cohorts by first post and their later activity.
, um AS (
    SELECT DISTINCT ArchiveVersion, OwnerUserId, date_trunc('month', CreationDate)::DATE AS month
    FROM posts WHERE OwnerUserId IS NOT NULL AND CreationDate IS NOT NULL
), co AS (
    SELECT ArchiveVersion, OwnerUserId, min(month) AS cohort FROM um GROUP BY 1, 2
), sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort, CAST(date_diff('month', co.cohort, um.month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size
FROM um JOIN co USING (ArchiveVersion, OwnerUserId) JOIN sz USING (cohort)
GROUP BY 1, 2
