WITH writes AS (
    SELECT table_name, last_updated,
           coalesce('failed' IN (status, process_status), false) AS failed,
           row_number() OVER (PARTITION BY table_name ORDER BY last_updated DESC, write_id DESC)
               AS from_end
    FROM (SELECT DISTINCT * FROM status_log)
), streaks AS (
    SELECT table_name, successes_after, count(*) AS n, min(last_updated) AS since
    FROM (
        SELECT *, from_end - row_number() OVER (PARTITION BY table_name ORDER BY from_end)
            AS successes_after
        FROM writes WHERE failed
    )
    GROUP BY ALL
)
SELECT table_name, sum(n)::BIGINT AS failures, max(n) AS longest_streak,
       coalesce(max(n) FILTER (successes_after = 0), 0) AS open_streak,
       max(since) FILTER (successes_after = 0) AS failing_since
FROM streaks GROUP BY table_name
