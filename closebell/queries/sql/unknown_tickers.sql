SELECT ticker, count(*) AS skipped_rows FROM staged ANTI JOIN dim_stock USING (ticker) GROUP BY ticker
