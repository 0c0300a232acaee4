-- Votes, upvotes, downvotes and net score per post (DuckDB).
SELECT PostId, COUNT(*) AS votes, COUNT(*) FILTER (WHERE VoteTypeId = 2) AS upvotes,
       COUNT(*) FILTER (WHERE VoteTypeId = 3) AS downvotes,
       COUNT(*) FILTER (WHERE VoteTypeId = 2) - COUNT(*) FILTER (WHERE VoteTypeId = 3) AS net_score
FROM vote_history WHERE PostId IS NOT NULL GROUP BY PostId
