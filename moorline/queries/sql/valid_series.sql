SELECT *, CASE WHEN has_metadata AND instrument_rd IS NOT NULL THEN EXISTS (
    SELECT 1 FROM sheet_rows WHERE sheet = 'Instruments' AND reference_designator = instrument_rd
) END AS is_valid
FROM (
    SELECT DISTINCT object_key AS folder,
           nullif(regexp_extract(object_key, '^(\w+-\w+-\w+-\w+)-\w+-\w+', 1), '') AS instrument_rd,
           object_key IN (SELECT table_name FROM stores) AS has_metadata
    FROM bucket_objects
    WHERE bucket_name = 'live' AND kind = 'directory' AND NOT contains(object_key, '/')
)
