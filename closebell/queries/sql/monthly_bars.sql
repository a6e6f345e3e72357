WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_min(open, date)::DOUBLE AS open,
           max(high)::DOUBLE AS high, min(low)::DOUBLE AS low, arg_max(cents, date) AS cents,
           try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
    FROM bars
    GROUP BY ticker, month_start
)
SELECT ticker, month_start, open, high, low, cents / 100 AS close, volume, trading_days,
       sign(cents - prev_cents) * sign(prev_cents)
           * ((2000000 * abs(cents - prev_cents) + abs(prev_cents)) // nullif(2 * abs(prev_cents), 0))
           / 10000 AS monthly_return_pct
FROM (SELECT *, lag(cents) OVER (PARTITION BY ticker ORDER BY month_start) AS prev_cents FROM months)
