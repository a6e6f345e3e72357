WITH closes AS (
    SELECT ticker, date, (close::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           lag(cents) OVER (PARTITION BY ticker ORDER BY date) AS prev_cents
    FROM first_bars
),
sums AS (
    SELECT *,
           sum(cents) OVER (stock ROWS 19 PRECEDING) AS cents_20, count(*) OVER (stock ROWS 19 PRECEDING) AS n_20,
           sum(cents) OVER (stock ROWS 49 PRECEDING) AS cents_50, count(*) OVER (stock ROWS 49 PRECEDING) AS n_50,
           stddev_samp(100 * (cents - prev_cents) / nullif(prev_cents, 0)) OVER (stock ROWS 29 PRECEDING) AS deviation
    FROM closes
    WINDOW stock AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, cents / 100 AS close,
       sign(cents_20) * ((2 * abs(cents_20) + n_20) // (2 * n_20)) / 100 AS ma_20,
       sign(cents_50) * ((2 * abs(cents_50) + n_50) // (2 * n_50)) / 100 AS ma_50,
       round(deviation, 4) AS volatility_30d
FROM sums
