-- Each dispatched stream with its outcome, which is null if its delivery gets processed.
SELECT d.table_name, d.refresh, q.result.listing AS listing,
       CASE WHEN d.config_path IN (SELECT config_path FROM check_configs)
              OR s.write_id IN (SELECT write_id FROM check_status_domain) THEN 'INVALID'
            WHEN decision <> 'PROCEED' THEN decision
            WHEN r.outcome IS NULL THEN 'RESPONSE_MISSING'
            WHEN r.outcome NOT IN ('READY', 'READY_TIMEOUT') THEN r.outcome
            WHEN d.refresh THEN NULL
            WHEN ends_with(s.data_response, 'refresh') THEN 'REFRESH_PAYLOAD'
            WHEN d.table_name NOT IN (SELECT table_name FROM stores) THEN 'NEEDS_REFRESH'
       END AS outcome
FROM fleet_dispatch d
JOIN harvest_decision USING (config_path)
LEFT JOIN statuses s ON s.table_name = d.table_name
LEFT JOIN request_readiness r ON r.file_path = s.data_response
LEFT JOIN request_log q ON q.file_path = s.data_response
QUALIFY row_number() OVER (PARTITION BY d.table_name, d.refresh ORDER BY d.config_path) = 1
    AND d.table_name IS NOT NULL
