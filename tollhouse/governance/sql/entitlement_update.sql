-- The entitlements under each user's latest update.
SELECT user_email, if(change_id IS NULL, held.scope_value, latest.scope_value) AS scope_value,
       if(change_id IS NULL, held.can_see_sensitive, latest.can_see_sensitive) AS can_see_sensitive,
       change_id IS NOT NULL AS updated
FROM entitlements AS held
LEFT JOIN (
    SELECT DISTINCT ON (user_email) *
    FROM entitlement_changes
    WHERE change_kind = 'update'
    ORDER BY changed_at DESC, change_id DESC
) AS latest USING (user_email)
