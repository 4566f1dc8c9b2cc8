WITH estimated AS (
    SELECT o.table_name, row_count, document, request_uuid IS NOT NULL AS succeeded,
           CASE WHEN succeeded THEN @integer(document, '$.sizeCalculation') / 1048576 END AS mb,
           CASE WHEN succeeded THEN @integer(document, '$.timeCalculation') END AS wait
    FROM first_offers o LEFT JOIN answers a ON a.table_name = o.table_name AND kind = 'estimate'
)
SELECT table_name, succeeded,
       CASE WHEN succeeded THEN
           row_number() OVER (PARTITION BY succeeded ORDER BY row_count NULLS LAST, table_name)
       END AS request_rank,
       if(mb >= 1024, mb / 1024, mb) AS size_value,
       CASE WHEN mb >= 1024 THEN 'GB' WHEN mb < 1024 THEN 'MB' END AS size_unit,
       CASE WHEN wait < 60 THEN wait || ' Seconds'
            WHEN wait < 3600 THEN (wait // 60) || if(wait // 60 = 1, ' Minute', ' Minutes')
            ELSE (wait // 3600) || if(wait // 3600 = 1, ' Hour', ' Hours') END AS wait_text,
       CASE WHEN NOT succeeded THEN @text(document, '$.message.status') END AS message
FROM estimated
