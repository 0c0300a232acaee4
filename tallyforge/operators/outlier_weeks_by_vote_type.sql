-- Outlier weeks of each vote type against that type's own mean (DuckDB).
WITH weekly AS (
  SELECT VoteTypeId, CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2, 3
), m AS (SELECT *, AVG(CAST(VoteCount AS DOUBLE)) OVER (PARTITION BY VoteTypeId) AS type_mean FROM weekly)
SELECT VoteTypeId, Year, WeekNumber, VoteCount, type_mean FROM m
WHERE CAST(VoteCount AS DOUBLE) < 0.8 * type_mean OR CAST(VoteCount AS DOUBLE) > 1.2 * type_mean
