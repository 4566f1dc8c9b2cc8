WITH families AS (
    SELECT line_id, reference_designator AS family, @integer(cells, '$.max_size') AS max_size
    FROM sheets WHERE sheet = 'axis_maxima' AND reference_designator <> '' AND max_size > 0
), sized AS (
    SELECT l.*, max_size, coalesce(len(bin) < max_size, false) AND NOT @has_hole(bin) AS padded
    FROM landed l LEFT JOIN families ON contains(left(table_name, 27), family)
    WHERE bin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, obs ORDER BY line_id) = 1
)
SELECT file_id, obs, table_name, padded, if(padded, range(max_size)::DOUBLE[], s.bin) AS bin,
       if(
           padded,
           list_transform(range(max_size)::DOUBLE[], lambda c: s.beam[list_position(s.bin, c)]),
           s.beam
       ) AS beam
FROM sized s
