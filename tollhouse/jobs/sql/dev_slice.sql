-- The earliest 500 pickups of each file.
SELECT service, source_file,
       (row_number() OVER (PARTITION BY service, source_file ORDER BY pickup_ts))::INTEGER AS slice_row, pickup_ts
FROM conform_trips
QUALIFY slice_row <= 500
