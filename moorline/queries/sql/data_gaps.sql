SELECT table_name, date_trunc('hour', last_before) + INTERVAL 1 HOUR AS gap_start,
       date_trunc('hour', first_after) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS empty_hours,
       last_before, first_after
FROM (
    SELECT table_name, observed_at AS first_after,
           lag(observed_at) OVER (PARTITION BY table_name ORDER BY observed_at) AS last_before
    FROM timed_rows
)
WHERE empty_hours >= 3
