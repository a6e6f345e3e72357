SELECT sector_name, avg(exact_return_pct) AS avg_return_pct
FROM stock_totals
GROUP BY sector_name
ORDER BY avg_return_pct DESC NULLS LAST, sector_name
