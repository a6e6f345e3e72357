SELECT ticker, prev_date, next_date, count(*) AS missing_days
FROM (SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date AS next_date FROM bars)
JOIN (SELECT DISTINCT date FROM bars) ON date > prev_date AND date < next_date
GROUP BY ALL
