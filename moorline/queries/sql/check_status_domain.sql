SELECT DISTINCT write_id, field, table_name, bad_value FROM (
    SELECT write_id, table_name,
           unnest(['status', 'process_status', 'requested_at', 'processed_at', 'last_refresh'])
               AS field,
           unnest([status, process_status, requested_at, processed_at, last_refresh]) AS bad_value
    FROM status_log
)
WHERE CASE field
    WHEN 'status'
        THEN bad_value NOT IN ('started', 'pending', 'failed', 'success', 'discontinued', 'unknown')
    WHEN 'process_status' THEN bad_value NOT IN ('pending', 'failed', 'success')
    ELSE bad_value <> '' AND @iso(bad_value) IS NULL END
