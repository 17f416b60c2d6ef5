-- Posts per archive, month and type with the mean score.
SELECT ArchiveVersion AS archiveversion, date_trunc('month', CreationDate)::DATE AS month, PostTypeId AS posttypeid,
       count(*) AS posts, avg(Score) AS avg_score
FROM posts WHERE CreationDate IS NOT NULL GROUP BY 1, 2, 3
