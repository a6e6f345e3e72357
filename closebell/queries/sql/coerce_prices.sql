SELECT line_id, date, ticker, sector, open, high, low, close, volume FROM staged WHERE bad_field IS NULL
