SELECT date, ticker, sector_name, actual_volume, avg_volume_20d, volume_ratio
FROM measures
ORDER BY date DESC, ticker
