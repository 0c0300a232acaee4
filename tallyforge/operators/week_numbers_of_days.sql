-- Calendar parts and the outlier, ISO and Monday week of each voting day (DuckDB).
WITH d AS (SELECT DISTINCT CAST(CreationDate AS DATE) AS vote_date FROM vote_history)
SELECT vote_date, CAST(year(vote_date) AS BIGINT) AS Year, CAST(month(vote_date) AS BIGINT) AS Month,
       CAST(day(vote_date) AS BIGINT) AS Day, CAST(isodow(vote_date) AS BIGINT) AS IsoWeekday,
       CAST(weekofyear(vote_date) AS BIGINT) AS IsoWeek,
       CAST(CASE WHEN month(vote_date) = 1 AND day(vote_date) <= 7 AND isodow(vote_date) >= 4 THEN 0
                 ELSE weekofyear(vote_date) END AS BIGINT) AS WeekNumber,
       CAST(floor((dayofyear(vote_date) + 7 - isodow(vote_date)) / 7) AS BIGINT) AS MondayWeek
FROM d
