SELECT date, daily_return_pct, volatility_30d
FROM measures
WHERE ticker = 'OZMERIK.QV'
ORDER BY date
