WITH layers AS (
    SELECT file_id, e.key AS attribute, @attribute(e.value, '$') AS attr_value, 1 AS layer
    FROM (SELECT *, @object(document, '$.attrs') AS attrs FROM headers), json_each(attrs) e
    UNION ALL
    SELECT file_id, unnest(['comment', 'Notes', 'Owner', 'date_processed']),
           unnest(
               ['Metadata adjusted.', 'Nightly copy.', 'Example Sea Network', '2025-03-03T00:00:00']
           ), 2
    FROM headers
    UNION ALL
    SELECT file_id, 'date_downloaded', min(result.request_dt), 2
    FROM headers h JOIN request_log ON h.listing = result.listing
    GROUP BY file_id
)
SELECT file_id, attribute, arg_max(attr_value, layer) AS attr_value
FROM layers
WHERE attr_value IS NOT NULL AND attribute NOT IN (
    'time_coverage_resolution', 'uuid', 'creator_email', 'contributor_name', 'contributor_role',
    'acknowledgement', 'requestUUID', 'feature_Type'
)
GROUP BY file_id, attribute
