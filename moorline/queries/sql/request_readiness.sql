WITH judged AS (
    SELECT file_path, table_name,
           CASE WHEN result.status_url IS NULL THEN 'FAILED_NO_URL'
                WHEN result.listing IN (SELECT listing FROM entries WHERE is_marker) THEN 'READY'
                WHEN coalesce(@iso(result.request_dt) > TIMESTAMP '2025-03-01', true) THEN 'PENDING'
                WHEN result.listing IN (SELECT listing FROM data_files) THEN 'READY_TIMEOUT'
                WHEN result.listing IN (SELECT listing FROM entries) THEN 'FAILED_EMPTY'
                ELSE 'FAILED_LISTING' END AS outcome
    FROM request_log
)
SELECT *,
       CASE WHEN outcome LIKE 'READY%' THEN 'success' WHEN outcome = 'PENDING' THEN 'pending'
            ELSE 'failed' END AS status,
       outcome LIKE 'READY%' AS data_ready
FROM judged
