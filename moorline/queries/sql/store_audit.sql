WITH faults AS (
    SELECT table_name, count(*) - count(DISTINCT time_s) AS repeats,
           count(*) FILTER (time_s < time_before) AS backward
    FROM (
        SELECT *, lag(time_s) OVER (PARTITION BY table_name ORDER BY row_id) AS time_before
        FROM timed_rows
    )
    GROUP BY table_name
)
SELECT table_name, row_count, missing_times, coalesce(repeats, 0) AS repeated_times,
       coalesce(backward, 0) AS backward_steps,
       missing_times + repeated_times + backward_steps > 0 AS needs_refresh,
       coalesce(@iso(end_date) = end_time, false) AS status_agrees
FROM spans LEFT JOIN faults USING (table_name) LEFT JOIN statuses USING (table_name)
