SELECT ticker, date, actual_volume, avg_volume_20d FROM measures
