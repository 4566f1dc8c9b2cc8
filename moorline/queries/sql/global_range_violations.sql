WITH ranges AS (
    SELECT * FROM global_ranges_table
    WHERE global_range_min IS NOT NULL AND global_range_max IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY reference_designator, parameter_id_r ORDER BY site, line_no) = 1
), readings AS (
    SELECT table_name, unnest(['temperature', 'pressure', 'conductivity']) AS variable,
           unnest([temperature, pressure, conductivity]) AS reading
    FROM stored_rows
)
SELECT table_name, variable, count(*) FILTER (@usable(reading)) AS checked,
       count(*) FILTER (NOT @usable(reading)) AS unusable,
       count(*) FILTER (@usable(reading) AND reading < global_range_min) AS below,
       count(*) FILTER (@usable(reading) AND reading > global_range_max) AS above
FROM readings
JOIN ranges ON reference_designator = left(table_name, 27) AND parameter_id_r = variable
GROUP BY table_name, variable
