SELECT sector_name, date, mean_close AS avg_close FROM sector_days
