WITH newest AS (
    SELECT table_name, file_id FROM headers SEMI JOIN readable_stores USING (table_name)
    WHERE kind = 'data'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY start_ts DESC, file_id DESC) = 1
), delivered AS (
    SELECT table_name, '' AS variable, attribute, attr_value
    FROM global_attributes JOIN newest USING (file_id)
    UNION ALL
    SELECT n.table_name, variable, attribute, attr_value
    FROM normalize_attributes
    JOIN newest n USING (file_id)
    JOIN store_variables v ON v.table_name = n.table_name AND v.name = variable
    WHERE variable NOT IN ('time', 'bin')
)
SELECT table_name, variable, attribute, coalesce(d.attr_value, s.attr_value) AS attr_value,
       CASE WHEN s.attr_value IS NULL THEN 'ADDED' WHEN s.attr_value <> d.attr_value THEN 'CHANGED'
            ELSE 'KEPT' END AS effect
FROM store_attributes s FULL JOIN delivered d USING (table_name, variable, attribute)
