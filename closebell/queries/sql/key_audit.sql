SELECT 'dim_sector(sector_id)' AS check_name, count(*) AS checked, count(*) - count(DISTINCT sector_id) AS violations
FROM dim_sector
UNION ALL SELECT 'dim_sector(sector_name)', count(*), count(*) - count(DISTINCT sector_name) FROM dim_sector
UNION ALL SELECT 'dim_stock(stock_id)', count(*), count(*) - count(DISTINCT stock_id) FROM dim_stock
UNION ALL SELECT 'dim_stock(ticker)', count(*), count(*) - count(DISTINCT ticker) FROM dim_stock
UNION ALL SELECT 'fact_prices(price_id)', count(*), count(*) - count(DISTINCT price_id) FROM fact_prices
UNION ALL SELECT 'fact_prices(stock_id, date)', count(*), count(*) - count(DISTINCT (stock_id, date)) FROM fact_prices
