WITH growth (table_name, due_in, stored, added) AS (
    VALUES ('dim_sector', 1, (SELECT count(*) FROM dim_sector),
            (SELECT count(DISTINCT sector) FROM staged ANTI JOIN dim_sector ON sector = sector_name)),
           ('dim_stock', 1, (SELECT count(*) FROM dim_stock),
            (SELECT count(*) FROM first_sectors ANTI JOIN dim_stock USING (ticker))),
           ('fact_prices', 2, (SELECT count(*) FROM fact_prices), (SELECT count(*) FROM added_bars))
)
SELECT attempt, table_name, if(attempt = due_in, added, 0) AS rows_added,
       stored + if(attempt >= due_in, added, 0) AS row_count
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM growth)
