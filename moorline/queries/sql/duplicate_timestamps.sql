SELECT table_name, file_id, sum(n - 1)::BIGINT AS duplicates,
       min(@stamp(time_s)) AS first_duplicate, max(@stamp(time_s)) AS last_duplicate
FROM (SELECT table_name, file_id, time_s, count(*) AS n FROM landed GROUP BY ALL)
WHERE n > 1 AND @valid(time_s)
GROUP BY table_name, file_id
