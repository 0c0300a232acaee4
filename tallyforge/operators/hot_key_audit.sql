-- Every parsed line of the re-send with its rank in its file, status and reasons (DuckDB).
WITH vote_feed_lines AS (SELECT * FROM resend_feed_lines)
SELECT * FROM {staging_audit}
