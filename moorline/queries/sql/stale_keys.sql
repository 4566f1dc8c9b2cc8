WITH files AS (
    SELECT *, split_part(object_key, '/', 1) AS table_name
    FROM bucket_objects WHERE kind = 'file' AND contains(object_key, '/')
), staged AS (SELECT * FROM files WHERE bucket_name = 'staging')
SELECT object_key, table_name, max(size_bytes) AS size_bytes
FROM files SEMI JOIN staged a USING (table_name) ANTI JOIN staged b USING (object_key)
WHERE bucket_name = 'live'
GROUP BY object_key, table_name
