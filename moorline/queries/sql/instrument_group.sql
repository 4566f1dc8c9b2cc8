SELECT entry_id, parts[1] AS site, parts[2] AS node, parts[3] AS port, parts[4] AS instrument,
       @family(reference_designator) AS group_code
FROM (SELECT *, string_split(reference_designator, '-') AS parts FROM instruments)
