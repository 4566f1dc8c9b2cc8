SELECT row_id, table_name, time_s,
       CASE WHEN NOT is_usable THEN 9
            WHEN lag(temperature) OVER series IS NULL OR lead(temperature) OVER series IS NULL THEN 2
            WHEN abs(temperature - (lag(temperature) OVER series + lead(temperature) OVER series) / 2)
                > spike + 1e-9 THEN 4
            ELSE 1 END AS spike_flag
FROM (SELECT *, @usable(temperature) AS is_usable FROM timed_rows) JOIN limits USING (table_name)
WHERE spike IS NOT NULL
WINDOW series AS (PARTITION BY table_name, is_usable ORDER BY time_s, row_id)
