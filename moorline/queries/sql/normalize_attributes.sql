WITH own AS (
    SELECT file_id, variable, e.key AS attribute, @attribute(e.value, '$') AS given
    FROM (SELECT *, @object(described, '$.attrs') AS attrs FROM header_variables), json_each(attrs) e
    WHERE given IS NOT NULL
)
SELECT file_id, variable, attribute,
       CASE WHEN attribute = 'units' AND given = 'ºC' THEN 'degree_C'
            WHEN attribute = 'ancillary_variables' THEN replace(given, ',', ' ')
            ELSE given END AS attr_value
FROM own
UNION ALL
SELECT file_id, variable, 'long_name',
       CASE WHEN variable = 'lat' THEN 'Location Latitude'
            WHEN variable = 'lon' THEN 'Location Longitude'
            WHEN variable = 'obs' THEN 'Observation'
            WHEN variable = 'deployment' THEN 'Deployment Number'
            WHEN variable = 'id' THEN 'Observation unique id'
            WHEN contains(variable, 'qc_results') THEN 'QC Checks Results'
            WHEN contains(variable, 'qc_executed') THEN 'QC Checks Executed' END AS long_name
FROM header_variables
ANTI JOIN (SELECT * FROM own WHERE attribute = 'long_name') USING (file_id, variable)
WHERE long_name IS NOT NULL
