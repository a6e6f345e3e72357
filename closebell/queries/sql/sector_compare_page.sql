SELECT sector_name, date, mean_close AS avg_close,
       100 * mean_close / nullif(first(mean_close) OVER (PARTITION BY sector_name ORDER BY date), 0) AS sector_index
FROM sector_days
ORDER BY sector_name, date
