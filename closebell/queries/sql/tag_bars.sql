SELECT ticker, date, open, high, low, close, adj_close, volume, sector
FROM provider_bars LEFT JOIN watchlist USING (ticker)
