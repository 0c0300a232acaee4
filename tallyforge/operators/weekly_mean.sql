-- Voted weeks, votes, mean weekly count and outlier weeks in one row (DuckDB).
WITH weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), m AS (SELECT COUNT(*) AS n_weeks, COALESCE(SUM(VoteCount), 0) AS n_votes,
                AVG(CAST(VoteCount AS DOUBLE)) AS mean_count FROM weekly)
SELECT CAST(n_weeks AS BIGINT) AS n_weeks, CAST(n_votes AS BIGINT) AS n_votes, mean_count,
       CAST((SELECT COUNT(*) FROM weekly
             WHERE CAST(VoteCount AS DOUBLE) < 0.8 * mean_count
                OR CAST(VoteCount AS DOUBLE) > 1.2 * mean_count) AS BIGINT) AS n_outliers
FROM m
