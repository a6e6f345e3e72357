SELECT ticker, date, company, sector_name, open, high, low, close, volume
FROM added_bars JOIN loaded_stocks USING (ticker)
