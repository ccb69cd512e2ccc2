-- The daily line charts.
SELECT service, day AS service_date,
       crz_segment || if(day < '2025-01-05', ' - before 5 Jan', ' - from 5 Jan (toll)') AS series, trips
FROM segment_days
