-- Rows, distinct Ids, repeated Ids and exact copies of vote_history (DuckDB).
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows, COUNT(DISTINCT Id) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT Id FROM vote_history GROUP BY Id HAVING COUNT(*) > 1)) AS repeated_ids,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vote_history)) AS BIGINT) AS exact_copies,
       COUNT(DISTINCT Id) = COUNT(*) AS is_unique
FROM vote_history
