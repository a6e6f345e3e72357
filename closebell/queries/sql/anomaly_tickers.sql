SELECT DISTINCT ticker
FROM measures
WHERE is_volume_spike
ORDER BY ticker
