SELECT line_id, raw.batch_date, raw.ticker, bad_field,
       CASE bad_field WHEN 'date' THEN raw.date WHEN 'ticker' THEN raw.ticker WHEN 'open' THEN raw.open
                      WHEN 'high' THEN raw.high WHEN 'low' THEN raw.low WHEN 'close' THEN raw.close
                      ELSE raw.volume END AS bad_value
FROM raw_prices AS raw JOIN staged USING (line_id)
WHERE bad_field IS NOT NULL
