WITH readings (view_name, date, measure) AS (
    SELECT 'vw_moving_averages', date, ma_50 FROM measures
    UNION ALL SELECT 'vw_daily_returns', date, daily_return_pct FROM measures
    UNION ALL SELECT 'vw_volatility', date, volatility_30d FROM measures
    UNION ALL SELECT 'vw_sector_performance', date, avg_daily_return_pct FROM sector_days
    UNION ALL SELECT 'vw_volume_anomaly', date, volume_ratio FROM measures
),
names (view_name) AS (
    VALUES ('vw_moving_averages'), ('vw_daily_returns'), ('vw_volatility'), ('vw_sector_performance'),
           ('vw_volume_anomaly')
)
SELECT view_name, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(measure) AS measure_count, round(fsum(abs(measure)), 4) AS measure_abs_sum
FROM names LEFT JOIN readings USING (view_name)
GROUP BY view_name
