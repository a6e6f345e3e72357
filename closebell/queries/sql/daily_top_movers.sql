SELECT date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, ticker))::INTEGER AS place,
       ticker, sector_name, daily_return_pct
FROM measures
WHERE daily_return_pct <> 0
QUALIFY place <= 10
