-- Each file's rows, which a complete load holds once.
SELECT service, source_file, all_rows AS file_rows, all_rows AS bronze_rows, first_pickup, last_pickup FROM landed_files
