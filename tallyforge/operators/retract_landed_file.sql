-- The votes table as if the first landed file had never been loaded (DuckDB).
WITH ready AS (SELECT * FROM {_ready_rows} WHERE load_order > 1)
SELECT * FROM {_votes_after_ready}
