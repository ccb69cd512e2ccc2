-- The size of each table after a full refresh.
SELECT 'gold_platform_daily' AS table_name, count(*) AS row_count, sum(trips)::BIGINT AS trips FROM gold_platform_daily
UNION ALL SELECT 'gold_daily_segment', count(*), sum(trips)::BIGINT FROM gold_daily_segment
UNION ALL SELECT 'gold_fee_summary', count(*), sum(trips)::BIGINT FROM gold_fee_summary
UNION ALL SELECT 'gold_wait_times', count(*), sum(trips)::BIGINT FROM gold_wait_times
UNION ALL SELECT 'gold_wait_era', count(*), sum(trips)::BIGINT FROM gold_wait_era
UNION ALL SELECT 'gold_weather_demand', count(*), sum(trips)::BIGINT FROM gold_weather_demand
UNION ALL SELECT 'gold_crz_zones', count(*), NULL FROM gold_crz_zones
UNION ALL SELECT 'dim_zone', count(*), NULL FROM zone_lookup
UNION ALL SELECT 'silver_trips', count(*), NULL FROM silver_trips
UNION ALL SELECT 'silver_weather_daily', count(*), NULL FROM silver_weather_daily
UNION ALL SELECT 'silver_hvfhv_clean', count(*), NULL FROM silver_clean_stream WHERE service = 'hvfhv'
UNION ALL SELECT 'silver_yellow_clean', count(*), NULL FROM silver_clean_stream WHERE service = 'yellow'
UNION ALL SELECT 'silver_hvfhv_quarantine', count(*), NULL FROM silver_quarantine_stream WHERE service = 'hvfhv'
UNION ALL SELECT 'silver_yellow_quarantine', count(*), NULL FROM silver_quarantine_stream WHERE service = 'yellow'
UNION ALL SELECT 'bronze_hvfhv_trips', count(*), NULL FROM hvfhv_trips
UNION ALL SELECT 'bronze_yellow_trips', count(*), NULL FROM yellow_trips
UNION ALL SELECT 'bronze_weather', count(*), NULL FROM weather_docs
