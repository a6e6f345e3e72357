SELECT ticker, sector,
       CASE WHEN ticker IN (SELECT ticker FROM provider_errors) THEN 'failed'
            WHEN bar_count > 0 THEN 'ok' ELSE 'empty' END AS status,
       coalesce(bar_count, 0) AS bar_count
FROM watchlist LEFT JOIN (SELECT ticker, count(*) AS bar_count FROM fetched_bars GROUP BY ticker) USING (ticker)
