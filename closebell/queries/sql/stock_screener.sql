SELECT ticker, sector_name, date, close, ma_20, ma_50, volatility_30d, volume_ratio, total_return_pct,
       (row_number() OVER (PARTITION BY sector_name ORDER BY total_return_pct DESC NULLS LAST, ticker))::INTEGER
           AS sector_rank
FROM measures JOIN stock_totals USING (ticker, sector_name)
WHERE bar_number = bar_count
