-- Outlier weeks over ISO week-numbering year and ISO week (DuckDB).
WITH weekly AS (
  SELECT CAST(isoyear(CreationDate) AS BIGINT) AS Year, CAST(weekofyear(CreationDate) AS BIGINT) AS WeekNumber,
         COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), m AS (SELECT AVG(CAST(VoteCount AS DOUBLE)) AS mean_count FROM weekly)
SELECT Year, WeekNumber, VoteCount
FROM weekly, m
WHERE CAST(VoteCount AS DOUBLE) < 0.8 * mean_count OR CAST(VoteCount AS DOUBLE) > 1.2 * mean_count
ORDER BY Year, WeekNumber
