-- vote_history after the loads in a table named ready, each replacing the rows of its Ids (DuckDB).
SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount FROM (
  SELECT *, max(load_order) OVER (PARTITION BY Id) AS last_order FROM ready) WHERE load_order = last_order
UNION ALL
SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount FROM vote_history
WHERE Id NOT IN (SELECT Id FROM ready)
