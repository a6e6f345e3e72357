SELECT ticker, date, volatility_30d
FROM measures
ORDER BY ticker, date
