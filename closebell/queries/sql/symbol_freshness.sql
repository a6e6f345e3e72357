SELECT ticker, sector, max(date) AS last_date, (DATE '2026-06-10' - max(date))::INTEGER AS days_behind
FROM watchlist LEFT JOIN stored_bars USING (ticker)
GROUP BY ticker, sector
ORDER BY days_behind DESC NULLS FIRST, ticker
