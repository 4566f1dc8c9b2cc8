SELECT a.file_id AS file_a, b.file_id AS file_b, table_name,
       greatest(a.start_time, b.start_time) AS overlap_start,
       least(a.end_time, b.end_time) AS overlap_end, a.listing = b.listing AS same_listing
FROM data_files a JOIN data_files b USING (table_name)
WHERE a.file_id < b.file_id AND a.start_time < a.end_time AND b.start_time < b.end_time
  AND a.start_time < b.end_time AND b.start_time < a.end_time
