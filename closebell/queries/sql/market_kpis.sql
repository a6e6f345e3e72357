SELECT count(DISTINCT ticker) AS stock_count, count(DISTINCT sector_name) AS sector_count,
       min(date) AS first_date, max(date) AS last_date
FROM bars
