-- Every row the votes table ever held and the files that wrote and replaced it (DuckDB).
WITH ready AS (SELECT * FROM {_ready_rows}),
versions AS (
  SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount, file_name, landed_at, load_order FROM ready
  UNION ALL
  SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount, NULL, NULL, 0 FROM vote_history
),
followed AS (
  SELECT v.*, (SELECT min(r.load_order) FROM ready r WHERE r.Id = v.Id AND r.load_order > v.load_order) AS next_order
  FROM versions v
)
SELECT v.Id, v.PostId, v.VoteTypeId, v.CreationDate, v.UserId, v.BountyAmount,
       v.file_name AS loaded_from, v.landed_at AS valid_from, n.file_name AS replaced_by, n.landed_at AS valid_to
FROM followed v LEFT JOIN (SELECT DISTINCT file_name, landed_at, load_order FROM ready) n ON n.load_order = v.next_order
