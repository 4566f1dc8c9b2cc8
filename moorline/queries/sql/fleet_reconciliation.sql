SELECT * FROM (
    SELECT table_name,
           coalesce(table_name IN (SELECT table_name FROM configs), false) AS configured,
           table_name IN (SELECT table_name FROM offers) AS offered,
           table_name IN (SELECT table_name FROM status_log) AS has_status,
           table_name IN (SELECT table_name FROM stores) AS has_store
    FROM (
        SELECT table_name FROM configs UNION SELECT table_name FROM offers
        UNION SELECT table_name FROM status_log UNION SELECT table_name FROM stores
    )
)
WHERE table_name IS NOT NULL AND NOT (configured AND offered AND has_status AND has_store)
