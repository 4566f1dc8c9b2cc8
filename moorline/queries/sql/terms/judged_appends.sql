-- The verdicts on the landed files among chosen_files, which each statement names.
WITH profiles AS (
    SELECT table_name, file_id, start_ts, any_value(s.bin) AS axis, min(obs) AS first_obs,
           first(time_s ORDER BY obs) AS first_time, last(time_s ORDER BY obs) AS last_time,
           CASE WHEN count(time_s) FILTER (@valid(time_s))
                    > count(DISTINCT time_s) FILTER (@valid(time_s)) THEN 'DUPLICATE_TIMES'
                WHEN bool_or(NOT @valid(time_s)) THEN 'MISSING_TIME'
                WHEN bool_or(@has_hole(l.bin)) THEN 'AXIS_HOLE'
                WHEN bool_or(len(l.bin) > coalesce(len(s.bin), 0)) THEN 'AXIS_GREW' END AS fault
    FROM landed l JOIN chosen_files USING (table_name, file_id) JOIN stores s USING (table_name)
    GROUP BY table_name, file_id, start_ts
), reasons AS (
    SELECT *, row_number() OVER files AS file_order,
           CASE WHEN bool_or(fault IN ('DUPLICATE_TIMES', 'AXIS_GREW'))
               OVER (files ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           THEN 'EARLIER_ERROR' ELSE fault END AS reason
    FROM profiles
    WINDOW files AS (PARTITION BY table_name ORDER BY start_ts, file_id)
)
SELECT reasons.*, coalesce(
    lag(last_time) OVER (PARTITION BY table_name, reason ORDER BY file_order), end_time_s
) AS time_before
FROM reasons LEFT JOIN spans USING (table_name)
