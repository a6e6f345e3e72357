WITH inserts AS (
    SELECT batch_date, count(*) AS inserted,
           count(*) FILTER (
               EXISTS (SELECT 1 FROM stored_bars AS held WHERE held.ticker = bar.ticker AND held.date > bar.date)
               OR EXISTS (SELECT 1 FROM added_bars AS held
                          WHERE held.ticker = bar.ticker AND held.date > bar.date AND held.batch_date < bar.batch_date)
           ) AS late_inserts
    FROM added_bars AS bar
    GROUP BY batch_date
)
SELECT batch_date, input_rows, rejected, coalesce(inserted, 0) AS inserted,
       input_rows - rejected - coalesce(inserted, 0) AS conflicts, coalesce(late_inserts, 0) AS late_inserts
FROM (SELECT batch_date, count(*) AS input_rows, count(bad_field) AS rejected FROM staged GROUP BY batch_date)
LEFT JOIN inserts USING (batch_date)
