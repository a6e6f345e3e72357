SELECT spikes_only, ticker, sector_name, count(*) AS anomaly_count
FROM anomaly_modes
GROUP BY ALL
ORDER BY spikes_only DESC, anomaly_count DESC, ticker
