WITH gaps AS (
    SELECT *, ln(close_before / close_after) AS jump,
           (SELECT max(date) FROM stored_bars AS bar
            WHERE bar.ticker = split.ticker AND close > 0 AND date < split_date) AS date_before
    FROM split_jumps AS split
),
gains AS (
    SELECT *, round(abs(jump) - abs(jump - sum(ln(split_ratio)) OVER from_last), 12) AS gain
    FROM gaps
    WINDOW from_last AS (PARTITION BY ticker, date_before ORDER BY split_date DESC)
),
unadjusted AS (
    SELECT * FROM gains
    WINDOW best_first AS (PARTITION BY ticker, date_before ORDER BY gain DESC, split_date DESC)
    QUALIFY first(gain) OVER best_first > 0 AND split_date >= first(split_date) OVER best_first
),
factored AS (
    SELECT *,
           (SELECT coalesce(product(split_ratio), 1) FROM unadjusted
            WHERE unadjusted.ticker = bar.ticker AND split_date > date) AS split_factor
    FROM stored_bars AS bar
)
SELECT ticker, date, open / split_factor AS open, high / split_factor AS high, low / split_factor AS low,
       close / split_factor AS close, volume, split_factor
FROM factored
