WITH pages AS (
    SELECT config_path, name, method, body, @document(body, 'ARRAY') AS document
    FROM configs LEFT JOIN latest ON kind = 'times' AND subject = instrument
), found AS (
    SELECT *, list_filter(
        @elements(document, '$'),
        lambda e: @text(e, '$.stream') = name AND @text(e, '$.method') = method
    )[1] AS own
    FROM pages
), ends AS (SELECT *, @text(own, '$.endTime') AS end_text FROM found)
SELECT config_path,
       CASE WHEN @iso(end_text) IS NOT NULL THEN 'OK'
            WHEN document IS NOT NULL THEN 'NOT_LISTED'
            WHEN regexp_extract(lower(body), '(?s)<title(\s[^>]*)?>(.*?)</title\s*>', 2)
                LIKE '%maintenance%' THEN 'MAINTENANCE'
            ELSE 'DOWN' END AS outcome,
       @iso(end_text) AS source_end
FROM ends
