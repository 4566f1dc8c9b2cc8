SELECT * FROM offers
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY entry_id, stream_index) = 1
