-- Conformed rows that break no drop rule.
SELECT * EXCLUDE (quarantine_reasons) FROM judged_trips WHERE len(quarantine_reasons) = 0
