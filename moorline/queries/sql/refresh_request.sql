WITH judged AS (
    SELECT c.table_name, s.* EXCLUDE (table_name),
           CASE WHEN status = 'discontinued' THEN 'DISCONTINUED'
                WHEN c.table_name NOT IN (SELECT table_name FROM offers) THEN 'NOT_FOUND'
                WHEN goldcopy THEN 'GOLDCOPY'
                WHEN e.request_uuid IS NULL THEN 'NO_DATA'
                WHEN a.document IS NULL THEN 'REQUEST_FAILED'
                ELSE 'PENDING' END AS outcome
    FROM configs c
    LEFT JOIN statuses s ON s.table_name = c.table_name
    LEFT JOIN answers e ON e.table_name = c.table_name AND e.kind = 'estimate'
    LEFT JOIN answers a ON a.table_name = c.table_name AND a.kind = 'request'
    WHERE c.table_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.table_name ORDER BY config_path) = 1
)
SELECT table_name, outcome,
       CASE outcome WHEN 'DISCONTINUED' THEN status WHEN 'PENDING' THEN 'pending' ELSE 'failed' END
           AS status,
       coalesce(data_ready, false) AND NOT made AS data_ready,
       outcome = 'PENDING' AS data_check,
       if(
           made,
           's3://harvest-cache.example/requests/' || table_name || '__202503__refresh',
           data_response
       ) AS data_response,
       process_status, NULL::VARCHAR AS end_date,
       if(outcome = 'NOT_FOUND', '2025-03-03T00:00:00', last_refresh) AS last_refresh
FROM (SELECT *, outcome IN ('PENDING', 'REQUEST_FAILED') AS made FROM judged)
