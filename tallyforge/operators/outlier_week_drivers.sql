-- The ten posts with the largest effect on each outlier week, by pairing every week with every post (DuckDB).
WITH dated AS (
  SELECT PostId, CAST(year(CreationDate) AS BIGINT) AS Year,
         CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0
                   ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber
  FROM vote_history
), weekly AS (
  SELECT Year, WeekNumber, count(*) AS VoteCount, avg(count(*)) OVER () AS mean_count, count(*) OVER () AS n_weeks
  FROM dated GROUP BY ALL
), posts AS (SELECT PostId, count(*) AS total FROM dated GROUP BY ALL),
post_weeks AS (SELECT PostId, Year, WeekNumber, count(*) AS votes FROM dated GROUP BY ALL),
effects AS (
  SELECT w.*, p.PostId, p.total, coalesce(v.votes, 0) AS votes, coalesce(v.votes, 0) * n_weeks - total AS scaled
  FROM {outlier_weeks} o JOIN weekly w USING (Year, WeekNumber) CROSS JOIN posts p
  LEFT JOIN post_weeks v ON v.Year = w.Year AND v.WeekNumber = w.WeekNumber AND v.PostId IS NOT DISTINCT FROM p.PostId
)
SELECT Year, WeekNumber,
       row_number() OVER (PARTITION BY Year, WeekNumber ORDER BY abs(scaled) DESC, PostId NULLS LAST) AS rank,
       PostId, votes, total / n_weeks AS usual, votes - total / n_weeks AS effect
FROM effects WHERE CASE WHEN VoteCount > mean_count THEN scaled > 0 ELSE scaled < 0 END
QUALIFY rank <= 10
