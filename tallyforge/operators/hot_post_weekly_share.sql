-- The busiest post of each week and its share of the week's votes (DuckDB).
WITH c AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, PostId, COUNT(*) AS n
  FROM vote_history GROUP BY 1, 2, 3
), tot AS (SELECT Year, WeekNumber, CAST(SUM(n) AS BIGINT) AS VoteCount FROM c GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Year, WeekNumber ORDER BY n DESC, PostId) AS k
      FROM c WHERE PostId IS NOT NULL)
SELECT tot.Year, tot.WeekNumber, VoteCount, PostId AS top_post, n AS top_votes,
       CAST(n AS DOUBLE) / VoteCount AS top_share
FROM tot JOIN r ON tot.Year = r.Year AND tot.WeekNumber = r.WeekNumber AND r.k = 1
