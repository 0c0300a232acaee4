-- Stored rows of the smallest Id (DuckDB).
SELECT * FROM vote_history WHERE Id = (SELECT MIN(Id) FROM vote_history)
