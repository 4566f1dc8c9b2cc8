WITH delivered AS (SELECT * FROM landed SEMI JOIN refresh_files USING (table_name, file_id)),
new_side AS (
    SELECT table_name, time_s, true AS is_new, if(@usable(temperature), temperature, NULL) AS t,
           if(@usable(pressure), pressure, NULL) AS p
    FROM delivered WHERE @valid(time_s)
    QUALIFY row_number() OVER (PARTITION BY table_name, time_s ORDER BY file_id, obs) = 1
), old_side AS (
    SELECT table_name, time_s, true AS is_old, if(@usable(temperature), temperature, NULL) AS t,
           if(@usable(pressure), pressure, NULL) AS p
    FROM timed_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, time_s ORDER BY row_id) = 1
), compared AS (
    SELECT table_name,
           CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed'
                WHEN n.t IS DISTINCT FROM o.t OR n.p IS DISTINCT FROM o.p THEN 'changed'
                ELSE 'unchanged' END AS effect
    FROM new_side n FULL JOIN old_side o USING (table_name, time_s)
)
SELECT table_name, count(*) FILTER (effect = 'added') AS added,
       count(*) FILTER (effect = 'removed') AS removed,
       count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'unchanged') AS unchanged
FROM (SELECT DISTINCT table_name FROM delivered) LEFT JOIN compared USING (table_name)
GROUP BY table_name
