-- Keys outside the declared schema per file, with line counts and longest value (DuckDB).
WITH lines AS (
  SELECT file_name, line_no, landed_at, line FROM vote_feed_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), scan AS (
  SELECT file_name, line_no, landed_at, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS well_formed
  FROM lines
), raw AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN well_formed THEN json_extract_string(line, '$.Id') END AS Id,
         CASE WHEN well_formed THEN json_extract_string(line, '$.PostId') END AS PostId,
         CASE WHEN well_formed THEN json_extract_string(line, '$.VoteTypeId') END AS VoteTypeId,
         CASE WHEN well_formed THEN json_extract_string(line, '$.CreationDate') END AS CreationDate,
         CASE WHEN well_formed THEN json_extract_string(line, '$.UserId') END AS UserId,
         CASE WHEN well_formed THEN json_extract_string(line, '$.BountyAmount') END AS BountyAmount,
         NOT well_formed AS is_malformed
  FROM scan
), trimmed AS (
  SELECT *, trim(Id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_id, trim(PostId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_post, trim(VoteTypeId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_type,
         trim(CreationDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_date, trim(UserId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_user, trim(BountyAmount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_bounty
  FROM raw
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN try_cast(t_id AS BIGINT) END AS v_id,
    CASE WHEN regexp_full_match(t_post, '[+-]?[0-9]+') THEN try_cast(t_post AS BIGINT) END AS v_post,
    CASE WHEN regexp_full_match(t_type, '[+-]?[0-9]+') THEN try_cast(t_type AS BIGINT) END AS v_type,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?Z?')
              AND left(t_date, 4) <> '0000'
         THEN try_cast(replace(rtrim(t_date, 'Z'), 'T', ' ') AS TIMESTAMP) END AS v_date,
    CASE WHEN regexp_full_match(t_user, '[+-]?[0-9]+') THEN try_cast(t_user AS BIGINT) END AS v_user,
    CASE WHEN regexp_full_match(t_bounty, '[+-]?[0-9]{1,15}(\.[0-9]{1,3})?')
         THEN try_cast(t_bounty AS DECIMAL(18,3)) END AS v_bounty
  FROM trimmed
), flagged AS (
  SELECT *, v_id IS NOT NULL AS id_ok, v_date IS NOT NULL AS date_ok,
         (PostId IS NULL OR v_post IS NOT NULL) AS post_ok,
         (VoteTypeId IS NULL OR v_type IS NOT NULL) AS type_ok,
         (UserId IS NULL OR v_user IS NOT NULL) AS user_ok,
         (BountyAmount IS NULL OR v_bounty IS NOT NULL) AS bounty_ok
  FROM typed
), keyed AS (
  SELECT file_name, line, unnest(json_keys(line)) AS key_name FROM scan WHERE well_formed
), valued AS (
  SELECT file_name, key_name,
         CASE WHEN json_type(line, '$."' || key_name || '"') = 'VARCHAR'
              THEN json_extract_string(line, '$."' || key_name || '"')
              ELSE CAST(json_extract(line, '$."' || key_name || '"') AS VARCHAR) END AS value
  FROM keyed
  WHERE key_name NOT IN ('Id', 'PostId', 'VoteTypeId', 'CreationDate', 'UserId', 'BountyAmount')
)
SELECT file_name, key_name, COUNT(*) AS line_count, MAX(length(value)) AS max_value_length
FROM valued GROUP BY 1, 2
