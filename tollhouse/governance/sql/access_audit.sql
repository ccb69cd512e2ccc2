-- What each user sees of the daily gold table.
WITH users AS (
    SELECT user_email, list(scope_value) AS scopes, count(*) FILTER (scope_value = '*') > 0 AS sees_all,
           count(*) FILTER (can_see_sensitive) > 0 AS sees_pay
    FROM entitlements
    WHERE user_email IS NOT NULL
    GROUP BY 1
)
SELECT user_email, sees_all, sees_pay, count(trips) AS visible_rows, ifnull(sum(trips), 0)::BIGINT AS visible_trips,
       fsum(total_driver_pay) FILTER (sees_pay) AS visible_driver_pay
FROM users LEFT JOIN gold_daily_segment ON sees_all OR platform_code IN scopes
GROUP BY 1, 2, 3
