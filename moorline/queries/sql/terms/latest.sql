SELECT * REPLACE (CASE WHEN status_code = 200 THEN body END AS body)
FROM responses
QUALIFY row_number() OVER (PARTITION BY kind, subject ORDER BY response_id DESC) = 1
