-- Outlier weeks against the mean of their own calendar year (DuckDB).
WITH weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), m AS (SELECT *, AVG(CAST(VoteCount AS DOUBLE)) OVER (PARTITION BY Year) AS year_mean FROM weekly)
SELECT Year, WeekNumber, VoteCount, year_mean FROM m
WHERE CAST(VoteCount AS DOUBLE) < 0.8 * year_mean OR CAST(VoteCount AS DOUBLE) > 1.2 * year_mean
