SELECT config_path, table_name, refresh, force_harvest,
       coalesce(table_name IN (SELECT table_name FROM limits), false) AS derive_flags
FROM configs
WHERE ends_with(config_path, '.yaml') AND left(string_split(config_path, '/')[-1], 27) IN (
    SELECT reference_designator FROM sheets
    WHERE sheet = 'site_dictionary' AND @number(cells, '$.stage') IN (1, 2)
)
