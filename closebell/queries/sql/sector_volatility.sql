SELECT sector_name, round(avg(volatility_30d) * sqrt(252), 4) AS avg_annualised_volatility
FROM measures
WHERE volatility_30d IS NOT NULL
GROUP BY sector_name
ORDER BY avg_annualised_volatility DESC, sector_name
