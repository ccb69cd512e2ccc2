-- How many tolled zones lie outside the toll borough.
SELECT count(*) AS bad_zones FROM gold_crz_zones WHERE in_crz AND borough <> 'Manhattan'
