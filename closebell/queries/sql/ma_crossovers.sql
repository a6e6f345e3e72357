SELECT ticker, date, if(ma_20 > ma_50, 'up', 'down') AS direction, close, ma_20, ma_50
FROM measures
WHERE ma_20 <> ma_50
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
