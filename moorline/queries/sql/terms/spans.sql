SELECT *, @stamp(start_time_s) AS start_time, @stamp(end_time_s) AS end_time
FROM (
    SELECT table_name, count(*) AS row_count,
           count(*) FILTER (NOT @valid(time_s)) AS missing_times,
           min(time_s) FILTER (@valid(time_s)) AS start_time_s,
           max(time_s) FILTER (@valid(time_s)) AS end_time_s
    FROM stored_rows GROUP BY table_name
)
