SELECT ticker, sector_name, first_close, last_close, exact_return_pct AS total_return_pct FROM stock_totals
