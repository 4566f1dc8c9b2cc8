-- chosen_files: refresh_files
SELECT * FROM rebuilt_rows
