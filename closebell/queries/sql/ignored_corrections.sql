SELECT ticker, date, batch_date,
       (new.open <> old.open)::INTEGER + (new.high <> old.high)::INTEGER + (new.low <> old.low)::INTEGER
           + (new.close <> old.close)::INTEGER + (new.volume <> old.volume)::INTEGER AS fields_changed,
       old.close AS stored_close, new.close AS staged_close, old.volume AS stored_volume, new.volume AS staged_volume
FROM newest_bars AS new JOIN stored_bars AS old USING (ticker, date)
WHERE fields_changed > 0
