-- The votes table after loading all files of which at most a tenth of the records failed (DuckDB).
WITH landed AS (SELECT * FROM vote_feed_lines UNION ALL SELECT * FROM resend_feed_lines),
vote_feed_lines AS (SELECT * FROM landed),
accepted AS (
  SELECT file_name FROM {staging_audit} GROUP BY file_name
  HAVING 10 * count(*) FILTER (staging_status = 'FAILED') <= count(*)
),
ready AS (SELECT * FROM {_ready_rows} WHERE file_name IN (SELECT file_name FROM accepted))
SELECT * FROM {_votes_after_ready}
