SELECT object_key, max(size_bytes) AS size_bytes
FROM bucket_objects
WHERE bucket_name = 'plots' AND starts_with(object_key, 'qc/')
  AND (contains(object_key, '_month_') OR contains(object_key, '_year_'))
GROUP BY object_key
