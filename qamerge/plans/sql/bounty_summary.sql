-- Bounties started and awarded per post.
WITH votes AS (SELECT * FROM qa_votes QUALIFY row_number() OVER (PARTITION BY ArchiveVersion, Id) = 1)
SELECT ArchiveVersion AS archiveversion, PostId AS post_id,
       count(*) FILTER (WHERE VoteTypeId = 8) AS bounties_started,
       count(*) FILTER (WHERE VoteTypeId = 9) AS bounties_closed,
       coalesce(sum(BountyAmount) FILTER (WHERE VoteTypeId = 8), 0)::BIGINT AS amount_offered,
       coalesce(sum(BountyAmount) FILTER (WHERE VoteTypeId = 9), 0)::BIGINT AS amount_awarded,
       min(CreationDate) AS first_bounty
FROM votes WHERE PostId IS NOT NULL AND VoteTypeId IN (8, 9)
GROUP BY 1, 2
