-- The votes table with the text Source added, after loading every landed file in order (DuckDB).
WITH ready AS (
  SELECT r.*, json_extract_string(f.line, '$.Source') AS Source
  FROM {_ready_rows} r JOIN vote_feed_lines f USING (file_name, line_no)
)
SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount, Source FROM (
  SELECT *, max(load_order) OVER (PARTITION BY Id) AS last_order FROM ready) WHERE load_order = last_order
UNION ALL
SELECT *, NULL FROM vote_history WHERE Id NOT IN (SELECT Id FROM ready)
