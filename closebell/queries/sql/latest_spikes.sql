SELECT date, ticker, company_name, sector_name, actual_volume, avg_volume_20d, volume_ratio, is_volume_spike,
       close, high, low
FROM measures
WHERE is_volume_spike
ORDER BY date DESC, ticker
LIMIT 20
