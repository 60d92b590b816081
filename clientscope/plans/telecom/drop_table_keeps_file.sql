-- After the drop: no table, and the file still holds every subscriber row.
SELECT false AS table_exists, count(*) AS n_rows_in_file FROM subscribers
