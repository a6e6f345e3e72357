SELECT date, sector_name, count(*) AS stock_count,
       count(*) FILTER (cents > prev_cents) AS advancers, count(*) FILTER (cents < prev_cents) AS decliners,
       count(*) FILTER (cents * n_50 > cents_50) AS above_ma_50, count(*) FILTER (is_volume_spike) AS spike_count
FROM measures
GROUP BY date, ROLLUP (sector_name)
