-- chosen_files: nightly_files
WITH errors AS (
    SELECT table_name, reason FROM judged_appends WHERE reason IN ('DUPLICATE_TIMES', 'AXIS_GREW')
), added AS (
    SELECT table_name, count(*) AS n, max(time_s) AS last_s FROM appended_rows GROUP BY table_name
)
SELECT table_name,
       CASE WHEN outcome IS NOT NULL THEN outcome
            WHEN table_name NOT IN (SELECT table_name FROM nightly_files) THEN 'NO_FILES'
            ELSE coalesce(reason, 'APPENDED') END AS outcome,
       coalesce(n, 0) AS rows_appended, greatest(end_time, @stamp(last_s)) AS end_time
FROM triaged
LEFT JOIN errors USING (table_name)
LEFT JOIN added USING (table_name)
LEFT JOIN spans USING (table_name)
WHERE NOT refresh
