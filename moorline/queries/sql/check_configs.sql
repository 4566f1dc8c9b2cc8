SELECT * FROM (
    SELECT config_path,
           unnest(['instrument', 'method', 'name', 'path', 'schedule', 'start_dt', 'end_dt'])
               AS field,
           unnest([instrument, method, name, path, schedule, start_dt, end_dt]) AS bad_value
    FROM configs
)
WHERE CASE WHEN field = 'schedule' THEN bad_value IS NULL
           WHEN field IN ('start_dt', 'end_dt') THEN bad_value <> '' AND @iso(bad_value) IS NULL
           ELSE bad_value IS NULL OR regexp_full_match(bad_value, '\s*') END
