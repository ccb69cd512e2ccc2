-- Visible rows of both wait tables per reader and platform.
SELECT reader, table_name, platform_code, count(*) AS rows_visible, sum(trips)::BIGINT AS trips
FROM reader_rights
JOIN (
    SELECT 'gold_wait_times' AS table_name, platform_code, trips FROM gold_wait_times
    UNION ALL
    SELECT 'gold_wait_era', platform_code, trips FROM gold_wait_era
) ON sees_all OR platform_code IN scopes
GROUP BY 1, 2, 3
