WITH RECURSIVE files AS (
    SELECT table_name, file_id, start_time, end_time FROM data_files WHERE start_time < end_time
), chain AS (
    SELECT table_name, 0 AS step, NULL::BIGINT AS file_id, NULL::TIMESTAMP AS start_time,
           min(start_time) AS end_time, false AS after_hole
    FROM files GROUP BY table_name
    UNION ALL
    SELECT table_name, step + 1, file_id, start_time, end_time, hole
    FROM (
        SELECT f.*, step, c.end_time AS reach,
               min(f.start_time) OVER (PARTITION BY table_name) AS next_start,
               next_start > reach + INTERVAL 1 MINUTE AS hole
        FROM chain c JOIN files f USING (table_name)
        WHERE f.end_time > c.end_time
    )
    WHERE start_time <= if(hole, next_start, reach) + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY end_time DESC, file_id) = 1
)
SELECT * FROM chain WHERE step > 0
