SELECT * FROM entries WHERE kind = 'data'
