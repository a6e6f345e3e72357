SELECT 'dim_sector' AS table_name, count(*) AS row_count FROM dim_sector
UNION ALL SELECT 'dim_stock', count(*) FROM dim_stock
UNION ALL SELECT 'fact_prices', count(*) FROM fact_prices
