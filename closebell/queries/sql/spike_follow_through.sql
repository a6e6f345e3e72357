WITH moves AS (
    SELECT bar.sector_name, is_volume_spike, horizon, 100 * (later.cents - bar.cents) / bar.cents AS move
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM measures WHERE cents <> 0) AS bar
    JOIN frames AS later ON later.stock_id = bar.stock_id AND later.bar_number = bar.bar_number + horizon
)
SELECT sector_name, is_volume_spike, horizon, count(*) AS bar_count,
       avg(move) AS avg_forward_pct, avg(abs(move)) AS avg_abs_forward_pct
FROM moves
GROUP BY ALL
