-- Bounties opened and awarded per post (DuckDB).
SELECT PostId,
       COUNT(*) FILTER (WHERE VoteTypeId = 8) AS opened,
       CAST(COALESCE(SUM(BountyAmount) FILTER (WHERE VoteTypeId = 8), 0) AS DECIMAL(28,3)) AS opened_amount,
       COUNT(*) FILTER (WHERE VoteTypeId = 9) AS awarded,
       CAST(COALESCE(SUM(BountyAmount) FILTER (WHERE VoteTypeId = 9), 0) AS DECIMAL(28,3)) AS awarded_amount
FROM vote_history WHERE VoteTypeId IN (8, 9) AND PostId IS NOT NULL GROUP BY PostId
