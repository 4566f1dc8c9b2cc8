WITH bins AS (
    SELECT table_name,
           unnest(generate_series(date_trunc('month', start_time), end_time, INTERVAL 1 MONTH))
               AS bin
    FROM spans WHERE missing_times = 0
)
SELECT b.table_name, epoch(last_day(bin))::BIGINT AS bin_epoch_s, count(row_id) AS row_count
FROM bins b
LEFT JOIN timed_rows r ON r.table_name = b.table_name AND date_trunc('month', observed_at) = bin
GROUP BY b.table_name, bin
