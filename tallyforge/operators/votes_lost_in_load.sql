-- Valid votes with no ready line in their file or a later one (DuckDB).
WITH ready AS (SELECT * FROM {_ready_rows}),
files AS (
  SELECT file_name, row_number() OVER (ORDER BY min(landed_at), file_name) AS load_order
  FROM vote_feed_lines GROUP BY file_name
),
valid AS (
  SELECT file_name, load_order, Id, count(*) AS valid_lines FROM {typed_feed_values} JOIN files USING (file_name)
  WHERE id_ok AND date_ok AND post_ok AND type_ok AND user_ok AND bounty_ok GROUP BY ALL
)
SELECT file_name, Id, valid_lines,
       Id IN (SELECT Id FROM vote_history) OR Id IN (SELECT Id FROM ready) AS in_votes_table
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM ready r WHERE r.Id = v.Id AND r.load_order >= v.load_order)
