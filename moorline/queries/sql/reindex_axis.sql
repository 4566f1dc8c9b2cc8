SELECT file_id, obs, table_name, len(l.bin) < len(s.bin) AS realigned,
       @aligned(l.bin, beam, s.bin) AS beam
FROM landed l JOIN stores s USING (table_name)
WHERE len(l.bin) <= len(s.bin)
