-- Lines that only one of the full audit and the lenient verdict would load (DuckDB).
SELECT file_name, line_no, a.staging_status AS audit_status, a.error_description AS audit_error,
       v.status AS verdict_status, v.error_description AS verdict_error
FROM {staging_audit} a JOIN {row_verdict} v USING (file_name, line_no)
WHERE (a.staging_status = 'READYTOLOAD') <> (v.status = 'READYTOLOAD')
