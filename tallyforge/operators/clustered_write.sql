-- vote_history with its key range of width 1,000,000 (DuckDB).
SELECT *, CAST(floor(Id / 1000000) AS BIGINT) AS id_range FROM vote_history
