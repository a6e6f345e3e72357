SELECT DISTINCT ticker, sector FROM staged WHERE ticker IS NOT NULL
