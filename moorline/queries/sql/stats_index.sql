WITH totals AS (
    SELECT instrument_rd, count(*) AS num_streams, sum(bytes_size)::BIGINT AS total_bytes,
           list(table_name ORDER BY table_name) AS streams
    FROM series_stats GROUP BY instrument_rd
), assets AS (
    SELECT reference_designator AS instrument_rd, cells, @text(cells, '$.instrument_url') AS page
    FROM sheets WHERE sheet = 'Instruments'
    QUALIFY row_number() OVER (PARTITION BY reference_designator ORDER BY line_id) = 1
)
SELECT instrument_rd, @text(cells, '$.name') AS name, @text(cells, '$.formal_name') AS formal_name,
       if(contains(page, 'https://'), page, 'https://gear.example' || page) AS url,
       @text(cells, '$.group_code') AS group_code, num_streams, total_bytes,
       @size_text(total_bytes) AS size_text, streams
FROM totals JOIN assets USING (instrument_rd)
