-- The daily platform table per reader.
SELECT reader, daily.* REPLACE (if(sees_pay, total_driver_pay, NULL) AS total_driver_pay,
                                if(sees_pay, avg_driver_share, NULL) AS avg_driver_share)
FROM reader_rights JOIN gold_platform_daily AS daily ON sees_all OR platform_code IN scopes
