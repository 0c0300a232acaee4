-- Weeks outside 0.8-1.2 x the mean of the eight preceding voted weeks (DuckDB).
WITH weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year, CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber, COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), t AS (
  SELECT *, COUNT(*) OVER w AS n_prev, AVG(CAST(VoteCount AS DOUBLE)) OVER w AS trailing_mean
  FROM weekly WINDOW w AS (ORDER BY Year, WeekNumber ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT Year, WeekNumber, VoteCount, trailing_mean FROM t
WHERE n_prev = 8 AND (CAST(VoteCount AS DOUBLE) < 0.8 * trailing_mean
                      OR CAST(VoteCount AS DOUBLE) > 1.2 * trailing_mean)
