-- Votes per calendar month and vote type with the share of the month (DuckDB).
WITH c AS (SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(month(CreationDate) AS BIGINT) AS Month,
                  VoteTypeId, COUNT(*) AS votes FROM vote_history GROUP BY 1, 2, 3)
SELECT *, CAST(votes AS DOUBLE) / SUM(votes) OVER (PARTITION BY Year, Month) AS share FROM c
