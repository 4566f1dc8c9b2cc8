SELECT * REPLACE (@document(cells, 'OBJECT') AS cells) FROM sheet_rows
