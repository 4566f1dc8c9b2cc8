SELECT f.* FROM data_files f JOIN triaged USING (table_name, listing)
WHERE outcome IS NULL AND NOT refresh
