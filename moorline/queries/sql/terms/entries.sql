WITH matched AS (
    SELECT DISTINCT *,
           'deployment(\d{4})_' || regexp_escape(table_name) AS opening,
           opening || '_(\d{8}T\d+.\d+)-(\d{8}T\d+.\d+).nc' AS data_pattern,
           opening || '_aggregate_provenance.json' AS provenance_pattern
    FROM listed_files
), named AS (
    SELECT *,
           CASE WHEN regexp_matches(name, data_pattern) THEN 'data'
                WHEN regexp_matches(name, provenance_pattern) THEN 'provenance' END AS kind,
           nullif(regexp_extract(name, data_pattern, 2), '') AS start_ts,
           nullif(regexp_extract(name, data_pattern, 3), '') AS end_ts
    FROM matched
)
SELECT *,
       CASE kind WHEN 'data' THEN regexp_extract(name, data_pattern, 1)
                 WHEN 'provenance' THEN regexp_extract(name, provenance_pattern, 1)
       END::INT AS deployment,
       @compact(start_ts) AS start_time, @compact(end_ts) AS end_time,
       @bytes(data_size, units) AS size_bytes,
       coalesce(contains(name, 'status.txt'), false) AS is_marker
FROM named
