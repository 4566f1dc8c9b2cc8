-- chosen_files: refreshing_files
WITH rebuilt AS (
    SELECT table_name, count(*) AS n, min(@stamp(time_s)) AS first_at, max(@stamp(time_s)) AS last_at
    FROM rebuilt_rows GROUP BY table_name
)
SELECT table_name,
       CASE WHEN outcome IS NOT NULL THEN outcome
            WHEN n IS NOT NULL THEN 'REFRESHED'
            WHEN table_name IN (SELECT table_name FROM judged_rebuilds) THEN 'AXIS_GREW'
            ELSE 'NO_FILES' END AS outcome,
       coalesce(n, row_count, 0) AS row_count,
       if(n IS NULL, start_time, first_at) AS start_time,
       if(n IS NULL, end_time, last_at) AS end_time
FROM triaged LEFT JOIN rebuilt USING (table_name) LEFT JOIN spans USING (table_name)
WHERE refresh
