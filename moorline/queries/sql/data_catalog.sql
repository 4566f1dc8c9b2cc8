WITH described AS (
    SELECT table_name, map(list(attribute), list(attr_value)) AS a
    FROM store_attributes
    WHERE variable = '' AND attribute
        IN ('title', 'Owner', 'Notes', 'subsite', 'node', 'sensor', 'collection_method', 'stream')
    GROUP BY table_name HAVING count(*) = 8
), products AS (
    SELECT table_name, list(name ORDER BY name) AS products FROM store_variables
    WHERE name = 'time' OR regexp_matches(product_id, 'L1|L2|BOTSFLU')
    GROUP BY table_name
)
SELECT table_name AS name, a['title'] AS description, a['Owner'] AS owner, a['Notes'] AS notes,
       a['subsite'] AS site, site || '-' || a['node'] AS infrastructure,
       infrastructure || '-' || a['sensor'] AS instrument, a['collection_method'] AS stream_method,
       a['stream'] AS stream, 's3://live.example/' || table_name AS urlpath,
       coalesce(products, []) AS data_products
FROM described LEFT JOIN products USING (table_name)
WHERE table_name IN (SELECT object_key FROM bucket_objects WHERE bucket_name = 'live')
  AND NOT contains(table_name, '/') AND table_name NOT IN ('index.html', 'data_availability')
