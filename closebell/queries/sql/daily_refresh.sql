WITH stocks AS (
    SELECT * FROM stored_stocks
    UNION ALL
    SELECT DISTINCT ticker, coalesce(company, ticker), nullif(sector, '')
    FROM ingested_bars LEFT JOIN company_names USING (ticker) ANTI JOIN dim_stock USING (ticker)
),
closes AS (
    SELECT ticker, date, close FROM stored_bars
    UNION ALL
    SELECT ticker, date, close::DECIMAL(18, 2)
    FROM ingested_bars ANTI JOIN stored_bars USING (ticker, date)
    WHERE abs(open) < 1e16 AND abs(high) < 1e16 AND abs(low) < 1e16 AND abs(close) < 1e16 AND volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY open, high, low, close, volume) = 1
),
histories AS (
    SELECT ticker, count(*) AS bar_count, max(date) AS last_date,
           list((close::DECIMAL(30, 2) * 100)::HUGEINT ORDER BY date DESC) AS cents,
           list_sum(cents[:20]) AS cents_20, least(bar_count, 20) AS n_20,
           list_sum(cents[:50]) AS cents_50, least(bar_count, 50) AS n_50
    FROM closes
    GROUP BY ticker
)
SELECT ticker, company AS company_name, sector_name, bar_count, last_date, cents[1] / 100 AS close,
       sign(cents_20) * ((2 * abs(cents_20) + n_20) // (2 * n_20)) / 100 AS ma_20,
       sign(cents_50) * ((2 * abs(cents_50) + n_50) // (2 * n_50)) / 100 AS ma_50
FROM histories JOIN stocks USING (ticker)
WHERE sector_name IS NOT NULL
