SELECT line_id, stock_id, date, open, high, low, close, volume
FROM staged JOIN dim_stock USING (ticker)
WHERE bad_field IS NULL
