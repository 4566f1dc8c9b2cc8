SELECT table_name, @object(document, '$.metadata') AS metadata
FROM (SELECT table_name, @document(store_json, 'OBJECT') AS document FROM stores)
WHERE document IS NOT NULL
