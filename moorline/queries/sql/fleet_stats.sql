SELECT *, @size_text(total_bytes) AS size_text
FROM (
    SELECT count(DISTINCT instrument_rd) AS num_instruments, count(*) AS num_streams,
           coalesce(sum(bytes_size), 0)::BIGINT AS total_bytes
    FROM series_stats
)
