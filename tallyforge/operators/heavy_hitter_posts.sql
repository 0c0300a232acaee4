-- Posts with at least 1% of all vote rows (null PostId rows count in the total), exact counts (DuckDB).
SELECT PostId, COUNT(*) AS est_votes
FROM vote_history
WHERE PostId IS NOT NULL
GROUP BY PostId
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM vote_history)
