SELECT ticker, date, daily_return_pct
FROM measures
ORDER BY ticker, date
