WITH totals AS (
    SELECT sector_name, date, count(*) AS n, (sum(close) * 100)::HUGEINT AS cents
    FROM first_bars JOIN first_sectors USING (ticker)
    WHERE sector_name IS NOT NULL
    GROUP BY sector_name, date
)
SELECT sector_name, date, n AS stock_count, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_close
FROM totals
