-- The release status.
SELECT first(certified_at ORDER BY certified_at DESC) AS last_certified_at, count(*) AS certified_releases,
       first(periods ORDER BY certified_at DESC, periods DESC) AS last_periods
FROM release_log
