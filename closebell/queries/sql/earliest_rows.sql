SELECT ticker, date, close, ma_20, ma_50, prev_close_price, daily_return_pct FROM measures WHERE bar_number <= 10
