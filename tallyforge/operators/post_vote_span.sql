-- First and last vote, voting days and span in days per post (DuckDB).
SELECT PostId, MIN(CreationDate) AS first_vote, MAX(CreationDate) AS last_vote,
       COUNT(DISTINCT CAST(CreationDate AS DATE)) AS vote_days,
       CAST(date_diff('day', CAST(MIN(CreationDate) AS DATE), CAST(MAX(CreationDate) AS DATE)) AS BIGINT) AS span_days
FROM vote_history WHERE PostId IS NOT NULL GROUP BY PostId
