-- One row per Id: latest date, then the greatest remaining values, nulls lowest (DuckDB).
SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Id ORDER BY CreationDate DESC, PostId DESC NULLS LAST,
         VoteTypeId DESC NULLS LAST, UserId DESC NULLS LAST, BountyAmount DESC NULLS LAST) AS k
  FROM vote_history) WHERE k = 1
