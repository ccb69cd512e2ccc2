-- The rows of each data set per reader.
WITH daily AS (
    SELECT DISTINCT reader, service, service_date, crz_segment
    FROM reader_rights JOIN gold_daily_segment ON sees_all OR platform_code IN scopes
), stored AS (
    SELECT reader, 'status' AS data_set FROM reader_rights
    UNION ALL SELECT reader, 'daily_' || service FROM daily
    UNION ALL SELECT reader, 'before_after' FROM daily
              WHERE service_date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-01-04'
              GROUP BY reader, service, crz_segment
    UNION ALL SELECT reader, 'fee_toll' FROM reader_rights JOIN gold_fee_summary ON sees_all OR platform_code IN scopes
              WHERE service = 'hvfhv' AND fee_era = 'toll'
              GROUP BY reader, platform
    UNION ALL SELECT reader, 'driver_share' FROM dashboard_driver_share
    UNION ALL SELECT reader, 'wait' FROM reader_rights JOIN wait_by_hour ON sees_all OR platform_code IN scopes
    UNION ALL SELECT unnest((SELECT list(reader) FROM reader_rights)), 'weather' FROM dashboard_weather
), expected AS (
    SELECT reader, unnest(['status', 'daily_hvfhv', 'daily_yellow', 'before_after', 'fee_toll', 'driver_share',
                           'wait', 'weather']) AS data_set
    FROM reader_rights
)
SELECT reader, data_set, count(stored.reader) AS row_count
FROM expected LEFT JOIN stored USING (reader, data_set)
GROUP BY 1, 2
