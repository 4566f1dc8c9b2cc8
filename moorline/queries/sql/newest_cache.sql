SELECT table_name, listing, min(start_time) AS begin_time, max(end_time) AS end_time,
       ((epoch_us(max(end_time)) - epoch_us(min(start_time))) // 86400000000)::INT AS span_days,
       coalesce(sum((size_bytes * 2 ** 60)::HUGEINT) FILTER (kind = 'data') / 2 ** 60, 0)
           AS total_bytes
FROM entries
WHERE contains(listing, table_name)
GROUP BY table_name, listing
HAVING bool_or(is_marker) AND span_days > 90
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY listing DESC) = 1
