WITH newest AS (
    SELECT stock_id, date, open, high, low, close, volume FROM newest_bars JOIN dim_stock USING (ticker)
),
stored AS (
    SELECT stock_id, date, open, high, low, close, volume FROM fact_prices
)
SELECT newest.*,
       CASE WHEN stored.close IS NULL THEN 'inserted' WHEN newest = stored THEN 'kept' ELSE 'updated' END AS outcome
FROM newest LEFT JOIN stored ON newest.stock_id = stored.stock_id AND newest.date = stored.date
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newest USING (stock_id, date)
