SELECT ticker, company, ticker || ' — ' || company AS label
FROM dim_stock
ORDER BY ticker
