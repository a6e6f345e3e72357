WITH frame_bars AS (
    SELECT bar.ticker, bar.date, bar.batch_date, bar.volume, held.volume AS held_volume
    FROM added_bars AS bar
    JOIN (SELECT * FROM stored_bars UNION ALL BY NAME SELECT * FROM added_bars) AS held
      ON held.ticker = bar.ticker AND held.date <= bar.date AND coalesce(held.batch_date <= bar.batch_date, true)
    QUALIFY row_number() OVER (PARTITION BY bar.ticker, bar.date ORDER BY held.date DESC) <= 20
),
judged AS (
    SELECT ticker, date, batch_date, volume, volume::HUGEINT * count(*) AS scaled, sum(held_volume) AS total
    FROM frame_bars
    GROUP BY ticker, date, batch_date, volume
)
SELECT ticker, date, batch_date, volume AS actual_volume,
       sign(scaled) * sign(total) * ((200 * abs(scaled) + abs(total)) // nullif(2 * abs(total), 0)) / 100
           AS volume_ratio
FROM judged
WHERE scaled > 2 * total
