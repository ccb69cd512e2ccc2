-- Exact wait percentiles of each week and month, from the trips themselves.
SELECT grain, date_trunc(grain, pickup_date)::DATE AS period_start, platform_code, crz_segment,
       count(*) AS valid_waits, quantile_disc(wait_min, 0.5) AS p50_wait_min,
       quantile_disc(wait_min, 0.9) AS p90_wait_min
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ride_hail_waits WHERE wait_min >= 0)
GROUP BY 1, 2, 3, 4
