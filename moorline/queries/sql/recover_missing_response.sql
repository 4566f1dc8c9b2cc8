SELECT table_name,
       CASE WHEN daily THEN 'RETRY_DAILY' WHEN refresh THEN 'RETRY_REFRESH' ELSE 'ERROR' END
           AS outcome,
       CASE WHEN daily THEN 'success' WHEN refresh THEN 'unknown' ELSE status END AS status,
       CASE WHEN daily THEN 'success' WHEN NOT refresh THEN process_status END AS process_status,
       daily OR (data_ready AND NOT refresh) AS data_ready,
       data_check AND NOT daily AND NOT refresh AS data_check,
       CASE WHEN NOT refresh THEN last_refresh END AS last_refresh, end_date
FROM (
    SELECT *, ends_with(data_response, 'daily') AS daily,
           ends_with(data_response, 'refresh') AS refresh
    FROM statuses
)
WHERE data_response IS NOT NULL AND data_response NOT IN (SELECT file_path FROM request_log)
