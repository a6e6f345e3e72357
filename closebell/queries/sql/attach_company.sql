SELECT DISTINCT ticker, sector, coalesce(company, ticker) AS company
FROM staged LEFT JOIN company_names USING (ticker)
WHERE ticker IS NOT NULL
