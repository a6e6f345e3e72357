SELECT ticker, date::DATE AS date,
       CASE WHEN isfinite(COLUMNS('^(open|high|low|close)$'))
            THEN round_even(COLUMNS('^(open|high|low|close)$') * 100, 0) / 100 END AS '\1',
       volume
FROM provider_bars
