-- The files that a rebuild takes from chosen_files, which each statement names.
WITH profiles AS (
    SELECT table_name, file_id, start_ts, min(obs) AS first_obs,
           first(bin ORDER BY obs) AS first_bin, max(len(bin)) AS longest,
           first(time_s ORDER BY obs) AS first_time, last(time_s ORDER BY obs) AS last_time,
           bool_or(NOT @valid(time_s) OR @has_hole(bin)) AS broken
    FROM screened JOIN chosen_files USING (table_name, file_id)
    GROUP BY table_name, file_id, start_ts
), taken AS (
    SELECT *, row_number() OVER files = 1 AS is_first, first_value(first_bin) OVER files AS axis
    FROM profiles
    WINDOW files AS (PARTITION BY table_name ORDER BY start_ts, file_id)
    QUALIFY is_first OR NOT broken
)
SELECT *, lag(last_time) OVER (PARTITION BY table_name ORDER BY start_ts, file_id) AS time_before,
       bool_or(NOT is_first AND coalesce(longest, 0) > coalesce(len(axis), 0))
           OVER (PARTITION BY table_name) AS failed
FROM taken
