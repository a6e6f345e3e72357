WITH observed AS (
    SELECT ticker, NULL::DATE AS valid_from, arg_min(sector_name, stock_id) AS sector_name
    FROM dim_stock JOIN dim_sector USING (sector_id)
    GROUP BY ticker
    UNION ALL
    SELECT ticker, batch_date, arg_min(sector, line_id)
    FROM raw_prices
    WHERE ticker <> '' AND sector <> ''
    GROUP BY ticker, batch_date
),
moves AS (
    SELECT * FROM observed
    QUALIFY sector_name IS DISTINCT FROM lag(sector_name) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
)
SELECT ticker, (row_number() OVER in_order)::INTEGER AS version, sector_name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
