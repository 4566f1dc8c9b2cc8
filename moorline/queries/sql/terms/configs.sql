SELECT config_path,
       instrument || '-' || stream.method || '-' || stream.name AS table_name,
       instrument, stream.method AS method, stream.name AS name, harvest_options.path AS path,
       coalesce(harvest_options.force_harvest, false) AS force_harvest,
       coalesce(harvest_options.refresh, false) AS refresh,
       coalesce(harvest_options.goldcopy, false) AS goldcopy,
       harvest_options.custom_range.start_dt AS start_dt,
       harvest_options.custom_range.end_dt AS end_dt,
       workflow_config.schedule AS schedule,
       coalesce(assignees, assigness) AS assignees, labels
FROM stream_configs
