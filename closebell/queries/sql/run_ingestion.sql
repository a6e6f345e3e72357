SELECT * FROM ingested_bars
