SELECT sector_name, date, sector_return_pct,
       100 * product(1 + coalesce(sector_return_pct, 0) / 100) OVER (PARTITION BY sector_name ORDER BY date)
           AS chained_index
FROM sector_days
