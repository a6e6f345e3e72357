SELECT date, ticker, company_name, sector_name, close, ma_20, ma_50 FROM measures
