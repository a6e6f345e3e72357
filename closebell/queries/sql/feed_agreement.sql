WITH table_closes AS (
    SELECT ticker, date::DATE AS date, round_even(close * 100, 0) AS one FROM adjusted_bars WHERE close IS NOT NULL
),
file_closes AS (
    SELECT ticker, date, round_even(close * 100, 0) AS other FROM export_bars WHERE close IS NOT NULL
),
days AS (
    SELECT ticker, date, min(abs(one - other)) AS gap, greatest(max(one) - min(one), max(other) - min(other)) AS spread
    FROM table_closes JOIN file_closes USING (ticker, date)
    GROUP BY ticker, date
)
SELECT ticker, count(*) AS common_days, count(*) FILTER (gap > 1) AS disputed_days,
       max(date) FILTER (gap > 1) AS last_disputed, max(gap) / 100 AS widest_gap,
       count(*) FILTER (spread > 1) AS inconsistent_days
FROM days
GROUP BY ticker
