-- The entitlements plus full access for ensured users who had none.
SELECT *, false AS inserted FROM entitlements
UNION ALL
SELECT DISTINCT user_email, '*', true, true
FROM entitlement_changes ANTI JOIN entitlements USING (user_email)
WHERE change_kind = 'ensure' AND user_email IS NOT NULL
