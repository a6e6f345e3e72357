WITH paired AS (
    SELECT ticker, sector_name, return_pct,
           CASE WHEN return_pct IS NOT NULL THEN avg(return_pct) OVER other_stocks END AS peers
    FROM returns
    WINDOW other_stocks AS (
        PARTITION BY sector_name, date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT ticker, sector_name, count(peers) AS paired_days,
       CASE WHEN var_samp(peers) >= 1e-12 THEN regr_slope(return_pct, peers) END AS beta,
       CASE WHEN var_samp(peers) >= 1e-12 THEN regr_intercept(return_pct, peers) END AS alpha_pct
FROM paired
GROUP BY ticker, sector_name
