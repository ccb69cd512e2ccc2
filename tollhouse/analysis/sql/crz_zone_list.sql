-- The tolled zones.
SELECT * EXCLUDE (in_crz) REPLACE (fee_share::DECIMAL(5, 3) AS fee_share) FROM gold_crz_zones WHERE in_crz
