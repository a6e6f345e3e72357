WITH ticks AS (
    SELECT ticker, round(daily_return_pct * 10000)::HUGEINT AS tick FROM measures WHERE daily_return_pct IS NOT NULL
),
ranges AS (
    SELECT ticker, min(tick) AS lowest, max(tick) - min(tick) AS span FROM ticks GROUP BY ticker
),
binned AS (
    SELECT *, if(span = 0, 1, least(60 * (tick - lowest) // nullif(span, 0) + 1, 60))::INTEGER AS bin
    FROM ticks JOIN ranges USING (ticker)
)
SELECT ticker, bin, (lowest + (bin - 1) * span / 60) / 10000 AS bin_low, (lowest + bin * span / 60) / 10000 AS bin_high,
       count(*) AS day_count
FROM binned
GROUP BY ticker, bin, lowest, span
