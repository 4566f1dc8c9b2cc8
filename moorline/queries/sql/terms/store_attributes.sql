WITH owners AS (
    SELECT table_name, '' AS variable, @object(metadata, '$.".zattrs"') AS attrs
    FROM readable_stores
    UNION ALL
    SELECT table_name, name, @object(notes, '$') FROM store_variables
)
SELECT table_name, variable, e.key AS attribute, @attribute(e.value, '$') AS attr_value
FROM owners, json_each(attrs) e
WHERE attr_value IS NOT NULL AND (variable = '' OR e.key <> '_ARRAY_DIMENSIONS')
