SELECT date, ticker, company, sector_name, open, high, low, close, volume FROM bars
