-- Passed and failed rows per file and rule.
SELECT service, source_file, test.name AS rule_name, test.action AS rule_action,
       count(*) FILTER (test.failed IS NOT TRUE) AS passed_rows, count(*) FILTER (test.failed) AS failed_rows
FROM (
    SELECT service, source_file, unnest([
        {name: 'has_source_file', action: 'fail', failed: source_file IS NULL},
        {name: 'dropoff_after_pickup', action: 'drop', failed: 'dropoff_after_pickup' IN quarantine_reasons},
        {name: 'duration_1_to_360_min', action: 'drop', failed: 'duration_1_to_360_min' IN quarantine_reasons},
        {name: 'distance_0_to_200_mi', action: 'drop', failed: 'distance_0_to_200_mi' IN quarantine_reasons},
        {name: 'known_zones', action: 'warn',
         failed: least(pu_zone_id, do_zone_id) < 1 OR greatest(pu_zone_id, do_zone_id) > 263},
        {name: 'fare_non_negative', action: 'warn', failed: passenger_fare < 0},
        {name: 'wait_non_negative', action: 'warn', failed: pickup_ts < request_ts}
    ]) AS test
    FROM judged_trips
)
GROUP BY 1, 2, 3, 4
