WITH expected AS (
    SELECT table_name,
           unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS bin
    FROM spans
), covered AS (
    SELECT DISTINCT table_name, date_trunc('hour', observed_at) AS bin, true AS has_data
    FROM timed_rows
)
SELECT split_part(table_name, '-', 1) AS site, date_trunc('month', bin)::DATE AS month_start,
       count(DISTINCT table_name) AS streams, count(*) AS expected_hours,
       count(has_data) AS covered_hours, count(has_data) / count(*) AS uptime
FROM expected LEFT JOIN covered USING (table_name, bin)
GROUP BY site, month_start
