SELECT spikes_only, date, ticker, sector_name, actual_volume, avg_volume_20d, volume_ratio
FROM anomaly_modes
WHERE ticker = 'OZMERIK.QV'
ORDER BY spikes_only DESC, date DESC
