SELECT * FROM (SELECT *, @document(header, 'OBJECT') AS document FROM entries)
WHERE document IS NOT NULL
