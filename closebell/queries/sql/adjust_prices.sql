SELECT * FROM adjusted_bars
