SELECT date, ticker, company_name, sector_name, close, prev_close_price, daily_return_pct FROM measures
