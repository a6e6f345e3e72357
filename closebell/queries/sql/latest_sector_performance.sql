SELECT date, sector_name, stock_count, avg_daily_return_pct, avg_close
FROM sector_days
ORDER BY date DESC, sector_name
LIMIT 30
