-- What each of the four sample readers may see.
SELECT reader, list(scope_value) AS scopes, bool_or(scope_value = '*') AS sees_all,
       bool_or(can_see_sensitive) AS sees_pay
FROM (SELECT unnest(['owner', 'analyst', 'both', 'nobody']) || '@lake.example' AS reader)
LEFT JOIN entitlements ON user_email = reader
GROUP BY 1
