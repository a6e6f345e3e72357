SELECT * FROM export_bars
