SELECT ticker, sector_name, first_close, last_close, total_return_pct,
       round(avg(exact_return_pct) OVER (PARTITION BY sector_name), 1) AS sector_return_pct
FROM stock_totals
ORDER BY total_return_pct DESC NULLS LAST, ticker
