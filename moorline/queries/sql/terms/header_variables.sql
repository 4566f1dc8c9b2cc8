SELECT file_id, table_name, kind, e.key AS variable, e.value AS described
FROM (SELECT *, @object(document, '$.variables') AS variables FROM headers), json_each(variables) e
