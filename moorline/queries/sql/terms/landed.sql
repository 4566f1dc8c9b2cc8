SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY file_id, obs) = 1
