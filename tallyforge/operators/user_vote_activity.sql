-- Per known voter: votes, favourites, bounties, distinct posts, first and last vote (DuckDB).
SELECT UserId, COUNT(*) AS votes, COUNT(*) FILTER (WHERE VoteTypeId = 5) AS favourites,
       COUNT(*) FILTER (WHERE VoteTypeId = 8) AS bounties, COUNT(DISTINCT PostId) AS posts,
       MIN(CreationDate) AS first_vote, MAX(CreationDate) AS last_vote
FROM vote_history WHERE UserId IS NOT NULL GROUP BY UserId
