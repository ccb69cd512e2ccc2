-- Each wide record's date and four cells, as text and typed.
SELECT station, obs_date AS date_text,
       try_cast(regexp_extract(obs_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS day,
       ['prcp', 'snow', 'tmax', 'tmin'] AS cells,
       [prcp, snow, tmax, tmin] AS texts,
       [try_cast(regexp_extract(cell, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) FOR cell IN texts] AS numbers
FROM weather_wide
