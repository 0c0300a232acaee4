-- Typed READYTOLOAD rows of all landed files with the place of their file in landing order (DuckDB).
SELECT t.Id, t.PostId, t.VoteTypeId, t.CreationDate, t.UserId, t.BountyAmount,
       file_name, line_no, f.landed_at, f.load_order
FROM {staging_audit} a JOIN {typed_feed_values} t USING (file_name, line_no)
JOIN (SELECT file_name, min(landed_at) AS landed_at,
             row_number() OVER (ORDER BY min(landed_at), file_name) AS load_order
      FROM vote_feed_lines GROUP BY file_name) f USING (file_name)
WHERE a.staging_status = 'READYTOLOAD'
