SELECT ticker, date, open, high, low, close, adj_close, volume
FROM provider_bars
WHERE date::DATE BETWEEN DATE '2024-06-10' AND DATE '2026-06-09'
