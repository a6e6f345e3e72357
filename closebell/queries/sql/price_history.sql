SELECT date, close::DOUBLE AS close, volume, ticker, company, sector_name
FROM bars
ORDER BY ticker, date
