SELECT feed, ticker, sector, date::DATE AS date, open, high, low, close, adj_close, volume
FROM (SELECT 'bars' AS feed, * FROM provider_bars UNION ALL BY NAME SELECT 'files' AS feed, * FROM export_bars)
LEFT JOIN watchlist USING (ticker)
