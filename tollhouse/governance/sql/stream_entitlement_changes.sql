-- Every row that ever exists, under the last update that follows its creation.
WITH steps AS (
    SELECT *, row_number() OVER history AS step,
           count(*) FILTER (change_kind IN ('ensure', 'insert')) OVER history AS adds
    FROM entitlement_changes
    WHERE user_email IS NOT NULL
    WINDOW history AS (PARTITION BY user_email ORDER BY changed_at, change_id)
), created AS (
    SELECT *, 0 AS step FROM entitlements
    UNION ALL
    SELECT user_email, scope_value, can_see_sensitive, step FROM steps WHERE change_kind = 'insert'
    UNION ALL
    SELECT user_email, '*', true, step
    FROM steps ANTI JOIN entitlements USING (user_email)
    WHERE change_kind = 'ensure' AND adds = 1
), latest AS (
    SELECT DISTINCT ON (user_email) * FROM steps WHERE change_kind = 'update' ORDER BY step DESC
)
SELECT user_email, if(latest.step > created.step, latest.scope_value, created.scope_value) AS scope_value,
       if(latest.step > created.step, latest.can_see_sensitive, created.can_see_sensitive) AS can_see_sensitive
FROM created LEFT JOIN latest USING (user_email)
