SELECT * REPLACE (
    coalesce(status, 'unknown') AS status,
    coalesce(data_ready, false) AS data_ready,
    coalesce(data_check, false) AS data_check
)
FROM status_log
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY last_updated DESC, write_id DESC) = 1
