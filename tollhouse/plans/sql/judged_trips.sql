-- Conformed rows with the drop rules they break.
SELECT *,
       if(dropoff_ts > pickup_ts, [], ['dropoff_after_pickup'])
       || if(trip_time_s >= 60 AND trip_time_s <= 21600, [], ['duration_1_to_360_min'])
       || if(trip_miles >= 0 AND trip_miles <= 200, [], ['distance_0_to_200_mi']) AS quarantine_reasons
FROM conform_trips
