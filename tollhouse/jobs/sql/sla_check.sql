-- The nightly health check on every date.
WITH seen AS (
    SELECT night::DATE AS check_date, night AT TIME ZONE 'UTC' AS checked_at,
           (SELECT max(registered_at) FROM file_manifest WHERE registered_at <= night AT TIME ZONE 'UTC')
               AS last_registered_at,
           (SELECT max(certified_at) FROM release_log WHERE certified_at <= night AT TIME ZONE 'UTC')
               AS last_certified_at
    FROM generate_series(TIMESTAMP '2022-01-01 23:30:00', TIMESTAMP '2025-02-28 23:30:00', INTERVAL 1 DAY) AS n (night)
)
SELECT * EXCLUDE (checked_at),
       CASE WHEN last_registered_at IS NULL THEN 'no_files'
            WHEN last_registered_at + INTERVAL 2 HOUR > checked_at THEN 'recent'
            WHEN last_certified_at >= last_registered_at THEN 'certified'
            ELSE 'breach' END AS state,
       state <> 'breach' AS keeping_up
FROM seen
