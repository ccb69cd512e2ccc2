-- January's trips with the names of their pickup zone.
SELECT trips.*, borough, zone_name AS zone, service_zone
FROM month_of_trips AS trips JOIN zone_lookup ON locationid = pu_zone_id
