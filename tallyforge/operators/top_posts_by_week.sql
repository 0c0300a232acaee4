-- The ten most voted posts of each week, ties to the smaller PostId (DuckDB).
WITH c AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, PostId, COUNT(*) AS votes
  FROM vote_history WHERE PostId IS NOT NULL GROUP BY 1, 2, 3
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Year, WeekNumber ORDER BY votes DESC, PostId) AS rank FROM c)
SELECT Year, WeekNumber, CAST(rank AS BIGINT) AS rank, PostId, votes FROM r WHERE rank <= 10
