-- Typed wide records with the values that didn't fit.
SELECT station, day AS obs_date, numbers[1] AS prcp, numbers[2] AS snow, numbers[3] AS tmax, numbers[4] AS tmin,
       if(day IS NULL AND trim(date_text, ' ') <> '', ['obs_date=' || date_text], [])
       || [cells[i] || '=' || texts[i] FOR i IN [1, 2, 3, 4] IF numbers[i] IS NULL AND trim(texts[i], ' ') <> '']
       AS rescued_data
FROM parsed_wide_records
