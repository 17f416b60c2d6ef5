-- Votes per archive, day and vote type.
WITH votes AS (SELECT * FROM qa_votes QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT ArchiveVersion AS archiveversion, CreationDate::DATE AS day, VoteTypeId AS votetypeid, count(*) AS votes,
       sum(BountyAmount)::BIGINT AS bounty_total
FROM votes GROUP BY 1, 2, 3
