SELECT table_name, count(DISTINCT row_id) AS row_count,
       count(DISTINCT row_id) FILTER (note_index IS NOT NULL) AS annotated_rows,
       count(DISTINCT row_id) FILTER (excluded) AS excluded_rows,
       count(DISTINCT note_index) AS annotations
FROM (SELECT *, string_split(table_name, '-') AS parts FROM timed_rows)
LEFT JOIN annotations_harvest
    ON reference_designator = array_to_string(parts[1:4], '-')
    AND coalesce(method = parts[5], true) AND coalesce(stream = parts[6], true)
    AND observed_at >= begin_time AND coalesce(observed_at <= end_time, true)
WHERE len(parts) = 6
GROUP BY table_name
