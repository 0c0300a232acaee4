-- The votes table after loads that store the voting day only and no voter (DuckDB).
WITH ready AS (
  SELECT * REPLACE (date_trunc('day', CreationDate)::TIMESTAMP AS CreationDate, NULL AS UserId) FROM {_ready_rows}
)
SELECT * FROM {_votes_after_ready}
