WITH closes AS (
    SELECT *, (close::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           lag(cents) OVER (PARTITION BY ticker ORDER BY date) AS prev_cents
    FROM first_bars
)
SELECT ticker, date, close::DOUBLE AS close, volume, prev_cents / 100 AS prev_close_price,
       sign(cents - prev_cents) * sign(prev_cents)
           * ((2000000 * abs(cents - prev_cents) + abs(prev_cents)) // nullif(2 * abs(prev_cents), 0))
           / 10000 AS daily_return_pct
FROM closes
QUALIFY date = max(date) OVER (PARTITION BY ticker)
