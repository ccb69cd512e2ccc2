-- Visible trips, pay and highest share per reader, platform and era.
SELECT reader, platform_code, fee_era, sum(trips)::BIGINT AS trips,
       fsum(total_driver_pay) FILTER (sees_pay) AS driver_pay, max(avg_driver_share) FILTER (sees_pay) AS max_share
FROM reader_rights JOIN gold_fee_summary ON sees_all OR platform_code IN scopes
GROUP BY 1, 2, 3
