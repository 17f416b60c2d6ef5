-- Posts whose score differs from up votes minus down votes.
, votes AS (SELECT * FROM qa_votes QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
, t AS (
    SELECT ArchiveVersion, PostId, count(*) FILTER (WHERE VoteTypeId = 2) AS up, count(*) FILTER (WHERE VoteTypeId = 3) AS down
    FROM votes WHERE PostId IS NOT NULL GROUP BY 1, 2
)
SELECT p.ArchiveVersion AS archiveversion, p.Id AS post_id, p.Score AS score, coalesce(t.up, 0) AS up_votes,
       coalesce(t.down, 0) AS down_votes
FROM posts p LEFT JOIN t ON t.ArchiveVersion = p.ArchiveVersion AND t.PostId = p.Id
WHERE p.Score IS DISTINCT FROM coalesce(t.up, 0) - coalesce(t.down, 0)
