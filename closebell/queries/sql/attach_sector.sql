SELECT line_id, ticker, sector AS staged_sector, sector_name, coalesce(sector <> sector_name, false) AS sector_differs
FROM staged JOIN stored_stocks USING (ticker)
WHERE sector_name IS NOT NULL
