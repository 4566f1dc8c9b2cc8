SELECT config_path, table_name, address || 'true' AS estimate_url, address || 'false' AS request_url
FROM (
    SELECT *, 'https://source.example/inv/' || request_path || '?beginDT=' || begin_dt
        || '&endDT=' || end_dt || '&format=application/netcdf&limit=-1&execDPA=true'
        || '&include_provenance=true&estimate_only=' AS address
    FROM request_window
)
