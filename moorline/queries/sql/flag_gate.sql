SELECT table_name, @iso(advanced_qaqc_end_date) AS flagged_until,
       @iso(end_date) IS NOT NULL AND coalesce(@iso(end_date) > flagged_until, true) AS due
FROM limits LEFT JOIN statuses USING (table_name)
