SELECT ticker, date, company, sector_name, open, high, low, close, volume
FROM (SELECT * FROM stored_bars UNION ALL BY NAME SELECT * FROM added_bars) JOIN loaded_stocks USING (ticker)
