-- Ids stored more than once, with rows, distinct whole rows and date range (DuckDB).
WITH v AS (SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount, COUNT(*) AS n
           FROM vote_history GROUP BY ALL)
SELECT Id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
       MIN(CreationDate) AS first_date, MAX(CreationDate) AS last_date
FROM v GROUP BY Id HAVING SUM(n) > 1
