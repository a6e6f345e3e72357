WITH versions AS (
    SELECT unnest([false, true]) AS is_after, ticker, date, cents FROM bars
    UNION ALL
    SELECT true, ticker, date, (close::DECIMAL(30, 2) * 100)::HUGEINT
    FROM added_bars JOIN stored_stocks USING (ticker)
    WHERE sector_name IS NOT NULL
),
sums AS (
    SELECT *, lag(cents) OVER stock AS prev_cents,
           sum(cents) OVER (stock ROWS 19 PRECEDING) AS cents_20, count(*) OVER (stock ROWS 19 PRECEDING) AS n_20,
           sum(cents) OVER (stock ROWS 49 PRECEDING) AS cents_50, count(*) OVER (stock ROWS 49 PRECEDING) AS n_50
    FROM versions
    WINDOW stock AS (PARTITION BY is_after, ticker ORDER BY date)
),
figures AS (
    SELECT is_after, ticker, date, cents / 100 AS close,
           sign(cents_20) * ((2 * abs(cents_20) + n_20) // (2 * n_20)) / 100 AS ma_20,
           sign(cents_50) * ((2 * abs(cents_50) + n_50) // (2 * n_50)) / 100 AS ma_50,
           sign(cents - prev_cents) * sign(prev_cents)
               * ((2000000 * abs(cents - prev_cents) + abs(prev_cents)) // nullif(2 * abs(prev_cents), 0))
               / 10000 AS daily_return_pct
    FROM sums
)
SELECT fresh.* EXCLUDE (is_after), if(stale.close IS NULL, 'inserted', 'updated') AS outcome
FROM (SELECT * FROM figures WHERE is_after) AS fresh
LEFT JOIN (SELECT * FROM figures WHERE NOT is_after) AS stale USING (ticker, date)
WHERE fresh.ma_20 IS DISTINCT FROM stale.ma_20
   OR fresh.ma_50 IS DISTINCT FROM stale.ma_50
   OR fresh.daily_return_pct IS DISTINCT FROM stale.daily_return_pct
