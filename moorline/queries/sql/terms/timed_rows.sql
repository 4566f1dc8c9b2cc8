SELECT *, @stamp(time_s) AS observed_at FROM stored_rows WHERE @valid(time_s)
