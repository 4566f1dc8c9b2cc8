SELECT kind, subject AS table_name, status_code, document,
       @text(document, '$.requestUUID') AS request_uuid
FROM (SELECT *, @document(body, 'OBJECT') AS document FROM latest)
WHERE kind IN ('estimate', 'request')
