, q AS (SELECT * FROM posts WHERE PostTypeId = 1), a AS (SELECT * FROM posts WHERE PostTypeId = 2), v AS (
    SELECT ArchiveVersion AS av, 'score' AS metric, CAST(Score AS DOUBLE) AS v FROM q
    UNION ALL SELECT ArchiveVersion, 'views', ViewCount FROM q
    UNION ALL SELECT q.ArchiveVersion, 'hours_to_first_answer', greatest(0, epoch_us(min(a.CreationDate)) - epoch_us(q.CreationDate)) / 3.6e9
              FROM q JOIN a ON a.ArchiveVersion = q.ArchiveVersion AND a.ParentId = q.Id GROUP BY q.ArchiveVersion, q.Id, q.CreationDate
    UNION ALL SELECT q.ArchiveVersion, 'hours_to_accepted_answer', greatest(0, epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 3.6e9
              FROM q JOIN a ON a.ArchiveVersion = q.ArchiveVersion AND a.Id = q.AcceptedAnswerId
)
SELECT av AS archiveversion, metric, count(v) AS questions, min(v) AS lowest, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99, max(v) AS highest
FROM v WHERE v IS NOT NULL GROUP BY GROUPING SETS ((av, metric), (metric))
