SELECT file_id, listing, table_name, kind, deployment, start_ts, end_ts, size_bytes,
       CASE WHEN kind = 'data' THEN
           row_number() OVER (PARTITION BY listing, table_name, kind ORDER BY start_ts, file_id)
       END::INT AS file_order
FROM entries WHERE kind IS NOT NULL
