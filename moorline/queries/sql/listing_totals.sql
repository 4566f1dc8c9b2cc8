SELECT * EXCLUDE (ready), @size_text(total_bytes) AS size_text, ready
FROM (
    SELECT listing, table_name, count(*) FILTER (kind = 'data') AS data_files,
           count(*) FILTER (kind = 'provenance') AS provenance_files,
           count(*) FILTER (kind = 'data' AND size_bytes IS NULL) AS unknown_sizes,
           coalesce(sum((size_bytes * 2 ** 60)::HUGEINT) FILTER (kind = 'data') / 2 ** 60, 0)
               AS total_bytes,
           bool_or(is_marker) AS ready
    FROM entries GROUP BY listing, table_name
)
