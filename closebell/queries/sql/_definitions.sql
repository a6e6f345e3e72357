-- Relations that the statements in this folder share. DuckDB evaluates only those that are used.
-- Exact quotients n / d are rounded half away from zero in integers: (2|n| + |d|) // 2|d|.
WITH RECURSIVE
bars AS (
    SELECT stock_id, ticker, company, company AS company_name, sector_name, date, open, high, low, close, volume,
           (close::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM fact_prices JOIN dim_stock USING (stock_id) JOIN dim_sector USING (sector_id)
),
frames AS (
    SELECT *,
           row_number() OVER stock AS bar_number,
           count(*) OVER (PARTITION BY stock_id) AS bar_count,
           lag(cents) OVER stock AS prev_cents,
           sum(cents) OVER last_20 AS cents_20,
           sum(cents) OVER last_50 AS cents_50,
           sum(volume) OVER last_20 AS volume_20,
           (count(*) OVER last_20)::HUGEINT AS n_20,
           (count(*) OVER last_50)::HUGEINT AS n_50
    FROM bars
    WINDOW stock AS (PARTITION BY stock_id ORDER BY date),
           last_20 AS (PARTITION BY stock_id ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY stock_id ORDER BY date ROWS 49 PRECEDING)
),
returns AS (
    SELECT *, 100 * (cents - prev_cents) / nullif(prev_cents, 0) AS return_pct FROM frames
),
measures AS (
    SELECT * REPLACE (open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close),
           sign(cents_20) * ((2 * abs(cents_20) + n_20) // (2 * n_20)) / 100 AS ma_20,
           sign(cents_50) * ((2 * abs(cents_50) + n_50) // (2 * n_50)) / 100 AS ma_50,
           prev_cents / 100 AS prev_close_price,
           sign(return_pct) * ((2000000 * abs(cents - prev_cents) + abs(prev_cents)) // nullif(2 * abs(prev_cents), 0))
               / 10000 AS daily_return_pct,
           round(stddev_samp(return_pct) OVER (PARTITION BY stock_id ORDER BY date ROWS 29 PRECEDING), 4)
               AS volatility_30d,
           volume AS actual_volume,
           (sign(volume_20) * ((2 * abs(volume_20) + n_20) // (2 * n_20)))::BIGINT AS avg_volume_20d,
           sign(volume) * sign(volume_20)
               * ((200 * abs(volume * n_20) + abs(volume_20)) // nullif(2 * abs(volume_20), 0))
               / 100 AS volume_ratio,
           volume * n_20 > 2 * volume_20 AS is_volume_spike
    FROM returns
),
anomaly_modes AS (
    SELECT true AS spikes_only, * FROM measures WHERE is_volume_spike
    UNION ALL
    SELECT false AS spikes_only, * FROM measures
),
sector_days AS (
    SELECT date, sector_name, count(*) AS stock_count, avg(return_pct) AS sector_return_pct,
           sum(cents) / count(*) / 100 AS mean_close,
           round(avg(return_pct), 4) AS avg_daily_return_pct,
           sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_close
    FROM returns
    GROUP BY date, sector_name
),
stock_ends AS (
    SELECT ticker, sector_name, arg_min(cents, date) AS first_cents, arg_max(cents, date) AS last_cents
    FROM bars
    GROUP BY ticker, sector_name
),
stock_totals AS (
    SELECT ticker, sector_name, first_cents / 100 AS first_close, last_cents / 100 AS last_close,
           100 * (last_cents - first_cents) / nullif(first_cents, 0) AS exact_return_pct,
           sign(exact_return_pct)
               * ((20000 * abs(last_cents - first_cents) + abs(first_cents)) // nullif(2 * abs(first_cents), 0))
               / 100 AS total_return_pct
    FROM stock_ends
),

-- The provider's side, as of 2026-06-10.
scaled_bars AS (
    SELECT ticker, date, COLUMNS('^(open|high|low|close)$') * (adj_close / nullif(close, 0)) AS '\1', volume
    FROM provider_bars
),
adjusted_bars AS (
    SELECT ticker, date,
           if(isfinite(COLUMNS('^(open|high|low|close)$')), COLUMNS('^(open|high|low|close)$'), NULL) AS '\1', volume
    FROM scaled_bars
),
fetched_bars AS (
    SELECT date, ticker, sector, open, high, low, close, volume
    FROM adjusted_bars JOIN watchlist USING (ticker) ANTI JOIN provider_errors USING (ticker)
    WHERE date::DATE BETWEEN DATE '2024-06-10' AND DATE '2026-06-09'
),
ingested_bars AS (
    SELECT date::DATE AS date, ticker, sector,
           round_even(COLUMNS('^(open|high|low|close)$') * 100, 0) / 100 AS '\1', volume
    FROM fetched_bars
),
export_lines AS (
    SELECT file_name, ticker, string_split(lower(lines[1]), ',')[2:] AS header, unnest(lines[2:]) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM provider_files)
),
export_cells AS (
    SELECT file_name, ticker, try_cast(line[:10] AS DATE) AS date,
           [regexp_extract(string_split(line, ',')[list_position(header, name) + 1],
                           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
            FOR name IN ['open', 'high', 'low', 'close', 'volume']] AS cells,
           [if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS prices
    FROM export_lines
    WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
export_bars AS (
    SELECT file_name, ticker, date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
           try_cast(trunc(try_cast(cells[5] AS DECIMAL(38, 12))) AS BIGINT) AS volume
    FROM export_cells
    WHERE date IS NOT NULL
),

-- The staged rows.
staged_numbers AS (
    SELECT line_id, batch_date, date, ticker, sector,
           regexp_extract(COLUMNS('^(open|high|low|close|volume)$'),
                          '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS '\1'
    FROM raw_prices
),
staged_values AS (
    SELECT line_id, batch_date,
           try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS date,
           nullif(ticker, '') AS ticker, nullif(sector, '') AS sector,
           try_cast(COLUMNS('^(open|high|low|close)$') AS DECIMAL(18, 2)) AS '\1',
           try_cast(trunc(try_cast(volume AS DECIMAL(38, 12))) AS BIGINT) AS volume
    FROM staged_numbers
),
staged AS (
    SELECT *,
           CASE WHEN date IS NULL THEN 'date' WHEN ticker IS NULL THEN 'ticker' WHEN open IS NULL THEN 'open'
                WHEN high IS NULL THEN 'high' WHEN low IS NULL THEN 'low' WHEN close IS NULL THEN 'close'
                WHEN volume IS NULL THEN 'volume' END AS bad_field
    FROM staged_values
),
first_bars AS (
    SELECT * FROM staged WHERE bad_field IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_date, line_id) = 1
),
newest_bars AS (
    SELECT * FROM staged WHERE bad_field IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_date DESC, line_id DESC) = 1
),
first_sectors AS (
    SELECT ticker, sector AS sector_name FROM staged WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY batch_date, line_id) = 1
),
stored_stocks AS (
    SELECT ticker, company, sector_name FROM dim_stock LEFT JOIN dim_sector USING (sector_id)
),
stored_bars AS (
    SELECT ticker, date, open, high, low, close, volume FROM fact_prices JOIN dim_stock USING (stock_id)
),
added_bars AS (
    SELECT * FROM first_bars ANTI JOIN stored_bars USING (ticker, date)
),
loaded_stocks AS (
    SELECT * FROM stored_stocks
    UNION ALL
    SELECT ticker, coalesce(company, ticker), sector_name
    FROM first_sectors LEFT JOIN company_names USING (ticker) ANTI JOIN dim_stock USING (ticker)
),

-- The provider's splits, held against the stored closes.
splits AS (
    SELECT ticker, date::DATE AS split_date, max(stock_splits) AS split_ratio
    FROM provider_bars
    WHERE date IS NOT NULL AND isfinite(stock_splits) AND stock_splits > 0 AND stock_splits <> 1
    GROUP BY ALL
),
flanked_splits AS (
    SELECT ticker, split_date, split_ratio,
           (arg_max(close, date) FILTER (date < split_date))::DOUBLE AS close_before,
           (arg_min(close, date) FILTER (date >= split_date))::DOUBLE AS close_after
    FROM splits JOIN stored_bars USING (ticker)
    WHERE close > 0
    GROUP BY ticker, split_date, split_ratio
),
split_jumps AS (
    SELECT *, abs(ln(close_before / close_after / split_ratio)) < abs(ln(close_before / close_after)) AS is_false_jump
    FROM flanked_splits
    WHERE close_before IS NOT NULL AND close_after IS NOT NULL
)
