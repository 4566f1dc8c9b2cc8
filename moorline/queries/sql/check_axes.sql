WITH files AS (
    SELECT table_name, file_id, max(coalesce(len(s.bin), 0))::INT AS store_size,
           max(coalesce(len(l.bin), 0))::INT AS file_size,
           bool_or(NOT @valid(time_s) OR @has_hole(l.bin)) AS broken,
           coalesce(bool_or(len(l.bin) > 0 AND l.bin IS DISTINCT FROM s.bin), false) AS differs,
           count(*) FILTER (coalesce(len(l.bin), 0) <> coalesce(len(beam), 0)) AS ragged_rows
    FROM landed l JOIN stores s USING (table_name)
    GROUP BY table_name, file_id
)
SELECT table_name, file_id,
       CASE WHEN broken THEN 'SKIP' WHEN file_size > store_size THEN 'ERROR'
            WHEN file_size < store_size THEN 'REALIGN' ELSE 'OK' END AS outcome,
       store_size, file_size, outcome = 'OK' AND differs AS coordinates_differ, ragged_rows
FROM files
