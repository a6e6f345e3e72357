SELECT ticker, sector, coalesce(company, ticker) AS company
FROM watchlist LEFT JOIN company_names USING (ticker)
