-- Raw rows dated outside their file's month.
SELECT service, source_file, period AS pickup_month, count(*) AS trips
FROM conform_trips
WHERE period <> if(service = 'hvfhv', source_file[16:22], source_file[17:23])
GROUP BY 1, 2, 3
