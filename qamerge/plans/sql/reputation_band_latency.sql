-- Hours to the accepted answer by the responder's reputation band.
, r AS (
    SELECT CASE WHEN u.Reputation >= 1 THEN CAST(floor(log10(u.Reputation)) AS INTEGER) ELSE 0 END AS band,
           greatest(date_diff('microsecond', q.CreationDate, a.CreationDate) / 3600000000.0, 0.0) AS hours
    FROM posts q
    JOIN posts a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId AND a.PostTypeId = 2
    JOIN users u ON u.ArchiveVersion = a.ArchiveVersion AND u.Id = a.OwnerUserId
    WHERE q.PostTypeId = 1
)
SELECT band, count(*) AS questions, avg(hours) AS avg_hours, quantile_cont(hours, 0.5) AS median_hours
FROM r GROUP BY band
