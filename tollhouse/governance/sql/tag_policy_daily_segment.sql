-- Visible trips and pay per reader and platform.
SELECT reader, platform_code, sum(trips)::BIGINT AS trips, fsum(total_driver_pay) FILTER (sees_pay) AS driver_pay
FROM reader_rights JOIN gold_daily_segment ON sees_all OR platform_code IN scopes
GROUP BY 1, 2
