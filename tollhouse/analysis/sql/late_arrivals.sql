-- Valid rows by the months between their pickup and their file's name.
SELECT service,
       (12 * try_cast(left(stamp, 4) AS INTEGER) + try_cast(right(stamp, 2) AS INTEGER)
        - 12 * year(pickup_date) - month(pickup_date))::INTEGER AS months_late,
       count(*) AS valid_rows, min(pickup_date) AS first_day, max(pickup_date) AS last_day
FROM (SELECT *, regexp_extract(source_file, '_(\d{4}-\d{2})', 1) AS stamp FROM silver_clean_stream)
GROUP BY 1, 2
