SELECT date, ticker, company_name, sector_name, volatility_30d FROM measures WHERE bar_number > bar_count - 10
