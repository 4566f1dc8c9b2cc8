SELECT config_path, table_name, NOT refresh AND s.end_time IS NOT NULL AS from_store,
       strftime(
           if(from_store, s.end_time, coalesce(@iso(c.start_dt), o.begin_time)),
           '%Y-%m-%dT%H:%M:%S.%fZ'
       ) AS begin_dt,
       strftime(
           if(from_store, TIMESTAMP '2025-03-03', coalesce(@iso(c.end_dt), o.end_time)),
           '%Y-%m-%dT%H:%M:%S.%fZ'
       ) AS end_dt,
       platform_code || '/' || mooring_code || '/' || instrument_code || '/' || o.method || '/'
           || o.stream AS request_path,
       table_name || if(refresh, '__202503__refresh', '__20250303T0000__daily') AS request_key
FROM configs c JOIN first_offers o USING (table_name) LEFT JOIN spans s USING (table_name)
