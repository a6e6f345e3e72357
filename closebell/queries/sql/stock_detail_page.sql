SELECT ticker, date, close, ma_20, ma_50, daily_return_pct, volatility_30d FROM measures
