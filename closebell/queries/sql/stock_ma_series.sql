SELECT date, close, ma_20, ma_50
FROM measures
WHERE ticker = 'OZMERIK.QV'
ORDER BY date
