-- Outlier weeks of vote_history (DuckDB): calendar year, week 0 for January 1-7
-- falling Thursday to Sunday, else the ISO week; outside 0.8-1.2 x the mean.
WITH weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), m AS (SELECT AVG(CAST(VoteCount AS DOUBLE)) AS mean_count FROM weekly)
SELECT Year, WeekNumber, VoteCount
FROM weekly, m
WHERE CAST(VoteCount AS DOUBLE) < 0.8 * mean_count OR CAST(VoteCount AS DOUBLE) > 1.2 * mean_count
ORDER BY Year, WeekNumber
