SELECT ticker, sector, failed_at, message
FROM watchlist JOIN provider_errors USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY failed_at DESC NULLS LAST, message NULLS LAST) = 1
