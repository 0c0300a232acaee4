-- Outlier weeks flagged round by round against the mean of the weeks not yet flagged (DuckDB).
WITH RECURSIVE weekly AS (
  SELECT CAST(year(CreationDate) AS BIGINT) AS Year,
         CAST(CASE WHEN month(CreationDate) = 1 AND day(CreationDate) <= 7 AND isodow(CreationDate) >= 4 THEN 0 ELSE weekofyear(CreationDate) END AS BIGINT) AS WeekNumber,
         COUNT(*) AS VoteCount
  FROM vote_history GROUP BY 1, 2
), rounds(k, flags, n_new) AS (
  SELECT 0, CAST([] AS STRUCT(y BIGINT, w BIGINT, r BIGINT)[]), 1
  UNION ALL
  SELECT k + 1,
         list_concat(flags, fresh),
         len(fresh)
  FROM (
    SELECT k, flags,
      coalesce((
        SELECT list({'y': w.Year, 'w': w.WeekNumber, 'r': k + 1})
        FROM weekly w,
             (SELECT avg(CAST(u.VoteCount AS DOUBLE)) AS m FROM weekly u
              WHERE NOT list_contains(list_transform(flags, lambda f: f.y * 100 + f.w), u.Year * 100 + u.WeekNumber)) mm
        WHERE NOT list_contains(list_transform(flags, lambda f: f.y * 100 + f.w), w.Year * 100 + w.WeekNumber)
          AND (CAST(w.VoteCount AS DOUBLE) < 0.8 * mm.m OR CAST(w.VoteCount AS DOUBLE) > 1.2 * mm.m)
      ), CAST([] AS STRUCT(y BIGINT, w BIGINT, r BIGINT)[])) AS fresh
    FROM rounds WHERE n_new > 0
  )
), final_flags AS (
  SELECT unnest(flags, recursive := true) FROM rounds WHERE n_new = 0
), final_mean AS (
  SELECT avg(CAST(w.VoteCount AS DOUBLE)) AS final_mean FROM weekly w
  WHERE NOT EXISTS (SELECT 1 FROM final_flags f WHERE f.y = w.Year AND f.w = w.WeekNumber)
)
SELECT w.Year, w.WeekNumber, w.VoteCount, f.r AS flag_round, m.final_mean
FROM weekly w JOIN final_flags f ON f.y = w.Year AND f.w = w.WeekNumber, final_mean m
