SELECT 'orphan_fact' AS check_name, count(*) AS checked,
       count(*) FILTER (stock_id NOT IN (SELECT stock_id FROM dim_stock)) AS violations
FROM fact_prices
UNION ALL
SELECT 'nonpositive_price', count(*), count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
FROM fact_prices
UNION ALL
SELECT 'inconsistent_range', count(*), count(*) FILTER (open > high OR close > high OR open < low OR close < low)
FROM fact_prices
UNION ALL
SELECT 'nonpositive_volume', count(*), count(*) FILTER (volume <= 0)
FROM fact_prices
UNION ALL
SELECT 'stock_without_sector', count(*), count(*) FILTER (sector_name IS NULL)
FROM stored_stocks
UNION ALL
SELECT 'stock_without_facts', count(*), count(*) FILTER (stock_id NOT IN (SELECT stock_id FROM fact_prices))
FROM dim_stock
UNION ALL
SELECT 'sector_without_stocks', count(*), count(*) FILTER (used.sector_id IS NULL)
FROM dim_sector LEFT JOIN (SELECT DISTINCT sector_id FROM dim_stock) AS used ON dim_sector.sector_id = used.sector_id
