-- Columns of the five input tables with Spark type names, nullability and position (DuckDB).
SELECT table_name, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BLOB' THEN 'binary'
                      ELSE lower(data_type) END AS data_type,
       true AS is_nullable, CAST(ordinal_position AS BIGINT) AS ordinal_position
FROM information_schema.columns
WHERE table_name IN ('vote_history', 'vote_feed_lines', 'load_runs', 'vote_types', 'dump_archives')
