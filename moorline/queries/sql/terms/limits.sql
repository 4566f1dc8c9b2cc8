SELECT reference_designator AS table_name, @number(cells, '$.low') AS low,
       @number(cells, '$.high') AS high, @number(cells, '$.spike') AS spike
FROM sheets
WHERE sheet = 'calculations' AND reference_designator IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reference_designator ORDER BY line_id) = 1
