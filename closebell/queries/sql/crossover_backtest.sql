WITH tradable AS (SELECT * FROM bars WHERE cents > 0),
ends AS (
    SELECT stock_id, ticker, sector_name, arg_min(cents, date) AS first_cents, arg_max(cents, date) AS last_cents
    FROM tradable
    GROUP BY ALL
),
crossings AS (
    SELECT stock_id, date, ma_20 > ma_50 AS is_up FROM measures WHERE ma_20 <> ma_50
    QUALIFY is_up <> lag(is_up) OVER (PARTITION BY stock_id ORDER BY date)
),
trades AS (
    SELECT crossings.stock_id, cents AS bought,
           coalesce(lead(cents) OVER (PARTITION BY crossings.stock_id ORDER BY crossings.date), last_cents) AS sold
    FROM crossings
    ASOF JOIN tradable ON crossings.stock_id = tradable.stock_id AND crossings.date < tradable.date
    JOIN ends ON crossings.stock_id = ends.stock_id
    QUALIFY is_up
)
SELECT ticker, sector_name, count(bought) AS trade_count, count(*) FILTER (sold > bought) AS winning_trades,
       100 * (coalesce(product(sold / bought), 1) - 1) AS strategy_return_pct,
       100 * (last_cents - first_cents) / first_cents AS hold_return_pct
FROM ends LEFT JOIN trades USING (stock_id)
GROUP BY stock_id, ticker, sector_name, first_cents, last_cents
