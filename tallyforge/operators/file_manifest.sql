-- Landed files with size, landing time, attempts, last status, loaded flag and order (DuckDB).
WITH f AS (SELECT file_name, MIN(landed_at) AS landed_at, COUNT(*) AS n_lines FROM vote_feed_lines GROUP BY 1),
r AS (SELECT file_name, COUNT(*) AS attempts, arg_max(status, (started_at, run_id)) AS last_status,
             bool_or(status = 'SUCCEEDED') AS loaded FROM load_runs GROUP BY 1)
SELECT f.file_name, f.landed_at, f.n_lines, COALESCE(r.attempts, 0) AS attempts, r.last_status,
       COALESCE(r.loaded, false) AS loaded,
       ROW_NUMBER() OVER (ORDER BY f.landed_at, f.file_name) AS load_order
FROM f LEFT JOIN r USING (file_name)
