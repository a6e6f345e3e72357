SELECT *, NULL::VARCHAR AS error FROM fetched_bars
UNION ALL BY NAME
SELECT ticker, sector,
       coalesce(first(message ORDER BY failed_at DESC, message NULLS LAST), 'request failed') AS error
FROM provider_errors JOIN watchlist USING (ticker)
GROUP BY ticker, sector
