SELECT (SELECT count(*) FROM watchlist) AS configured_stocks,
       (SELECT count(DISTINCT sector) FROM watchlist) AS configured_sectors,
       (SELECT count(*) FROM watchlist SEMI JOIN provider_errors USING (ticker)) AS failed_stocks,
       count(*) AS row_count, count(DISTINCT ticker) AS stocks_saved, min(date) AS first_date, max(date) AS last_date
FROM ingested_bars
