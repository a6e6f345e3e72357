WITH closes AS (
    SELECT ticker, date AS bar_date, arg_min(close, price_id) AS close
    FROM fact_prices JOIN dim_stock USING (stock_id) JOIN dim_sector USING (sector_id)
    GROUP BY ticker, date
),
calendar AS (
    SELECT ticker, unnest(range(min(bar_date), DATE '2026-06-01', INTERVAL 1 DAY))::DATE AS date
    FROM closes
    GROUP BY ticker
)
SELECT calendar.ticker, date, bar_date, close, (date - bar_date)::INTEGER AS days_stale
FROM calendar ASOF JOIN closes ON calendar.ticker = closes.ticker AND date >= bar_date
