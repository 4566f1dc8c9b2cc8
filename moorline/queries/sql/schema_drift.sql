WITH in_file AS (
    SELECT file_id, table_name, variable, true AS delivered,
           list_transform(@texts(described, '$.dims'), lambda d: if(d = 'obs', 'time', d))
               AS file_dims
    FROM header_variables SEMI JOIN readable_stores USING (table_name)
    WHERE kind = 'data' AND variable NOT IN ('obs', 'lat', 'lon') AND (
        @text(described, '$.dtype') IS DISTINCT FROM '|O'
        OR regexp_matches(variable, 'qartod_executed|frame_type')
    )
), in_store AS (
    SELECT file_id, table_name, v.name AS variable, true AS stored, dims AS store_dims
    FROM headers JOIN store_variables v USING (table_name)
    WHERE kind = 'data'
)
SELECT file_id, variable, table_name,
       CASE WHEN stored IS NULL THEN 'ADDED' WHEN delivered IS NULL THEN 'MISSING'
            WHEN file_dims IS NOT NULL AND store_dims IS NOT NULL
             AND file_dims IS DISTINCT FROM store_dims THEN 'MISALIGNED' END AS drift,
       file_dims, store_dims
FROM in_file FULL JOIN in_store USING (file_id, table_name, variable)
WHERE drift IS NOT NULL
