-- Votes per calendar day with the running total (DuckDB).
WITH c AS (SELECT CAST(CreationDate AS DATE) AS vote_date, COUNT(*) AS VoteCount FROM vote_history GROUP BY 1)
SELECT vote_date, VoteCount, CAST(SUM(VoteCount) OVER (ORDER BY vote_date) AS BIGINT) AS running_total FROM c
