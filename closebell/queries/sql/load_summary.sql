SELECT count(*) AS input_rows, count(DISTINCT sector) AS sectors_seen, count(DISTINCT ticker) AS stocks_seen,
       count(*) FILTER (stock_id IS NOT NULL AND bad_field IS NOT NULL) AS rejected,
       count(*) FILTER (stock_id IS NULL) AS skipped,
       count(*) FILTER (stock_id IS NOT NULL AND bad_field IS NULL) AS attempted,
       (SELECT count(*) FROM added_bars SEMI JOIN dim_stock USING (ticker)) AS inserted
FROM staged LEFT JOIN dim_stock USING (ticker)
