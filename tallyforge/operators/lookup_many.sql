-- The stored votes of all Ids on failed lines, and the Ids without any (DuckDB).
WITH listed AS (
  SELECT DISTINCT t.Id FROM {staging_audit} a JOIN {typed_feed_values} t USING (file_name, line_no)
  WHERE a.staging_status = 'FAILED' AND t.Id IS NOT NULL
)
SELECT l.Id, h.PostId, h.VoteTypeId, h.CreationDate, h.UserId, h.BountyAmount, h.Id IS NOT NULL AS found
FROM listed l LEFT JOIN vote_history h ON h.Id = l.Id
