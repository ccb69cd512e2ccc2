-- Daily trips per service with the study station's weather.
SELECT pickup_date AS service_date, min(period) AS period, min(fee_era) AS fee_era, service, count(*) AS trips,
       min(prcp) AS prcp_mm, min(snow) AS snow_mm, min(tmax) AS tmax_c, min(tmin) AS tmin_c,
       if(snow_mm > 0, 'snow', if(prcp_mm IS NULL, 'no_data', if(prcp_mm < 5, 'dry', 'wet'))) AS weather_class
FROM trip_segments
LEFT JOIN (FROM silver_weather_daily WHERE station_id = 'USW00094728') ON obs_date = pickup_date
GROUP BY pickup_date, service
