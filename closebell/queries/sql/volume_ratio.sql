SELECT ticker, date, actual_volume, volume_ratio FROM measures
