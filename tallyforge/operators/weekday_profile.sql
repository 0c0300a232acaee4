-- Votes per calendar year and ISO weekday with the share of the year (DuckDB).
WITH c AS (SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(isodow(CreationDate) AS BIGINT) AS IsoWeekday,
                  COUNT(*) AS votes FROM vote_history GROUP BY 1, 2)
SELECT *, CAST(votes AS DOUBLE) / SUM(votes) OVER (PARTITION BY Year) AS share FROM c
