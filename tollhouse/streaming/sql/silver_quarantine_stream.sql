-- Conformed rows that break a drop rule.
SELECT * FROM judged_trips WHERE len(quarantine_reasons) > 0
