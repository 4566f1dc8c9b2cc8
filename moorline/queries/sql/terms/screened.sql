WITH marked AS (
    SELECT *, coalesce('' IN (temperature_qartod_executed, pressure_qartod_executed), false) AS bad
    FROM landed
)
SELECT * EXCLUDE (bad) FROM marked
QUALIFY NOT bad
    AND NOT (@valid(time_s) AND bool_or(bad) OVER (PARTITION BY table_name, file_id, time_s))
