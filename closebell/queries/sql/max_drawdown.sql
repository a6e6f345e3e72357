WITH falls AS (
    SELECT ticker, date, cents, max(cents) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           100 * (peak - cents) / peak AS drawdown
    FROM bars
    WHERE cents > 0
),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT ticker, worst.drawdown AS max_drawdown_pct,
       min(falls.date) FILTER (worst.drawdown > 0 AND falls.cents = worst.peak) AS peak_date,
       if(worst.drawdown > 0, worst.date, NULL) AS trough_date,
       min(falls.date) FILTER (worst.drawdown > 0 AND falls.date > worst.date AND falls.cents >= worst.peak)
           AS recovery_date
FROM worst JOIN falls USING (ticker)
GROUP BY ticker, worst.drawdown, worst.date
