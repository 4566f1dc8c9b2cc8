WITH lists AS (
    SELECT subject, @elements(document, '$') AS notes
    FROM (SELECT *, @document(body, 'ARRAY') AS document FROM latest WHERE kind = 'annotations')
    WHERE subject IN (SELECT reference_designator FROM sheet_rows WHERE sheet = 'site_dictionary')
)
SELECT subject AS reference_designator, (place - 1)::INT AS note_index,
       @integer(note, '$.id') AS annotation_id, @text(note, '$.stream') AS stream,
       @text(note, '$.method') AS method, try(epoch_ms(@integer(note, '$.beginDT'))) AS begin_time,
       try(epoch_ms(@integer(note, '$.endDT'))) AS end_time, @text(note, '$.qcFlag') AS qc_flag,
       @boolean(note, '$.exclusionFlag') AS excluded, @text(note, '$.annotation') AS annotation
FROM (SELECT subject, unnest(notes) AS note, generate_subscripts(notes, 1) AS place FROM lists)
