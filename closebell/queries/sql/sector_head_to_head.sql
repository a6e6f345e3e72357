WITH matches AS (
    SELECT one.sector_name AS sector_a, other.sector_name AS sector_b,
           one.sector_return_pct AS a, other.sector_return_pct AS b
    FROM sector_days AS one JOIN sector_days AS other USING (date)
    WHERE sector_a < sector_b AND a IS NOT NULL AND b IS NOT NULL
)
SELECT sector_a, sector_b, count(*) AS common_days,
       count(*) FILTER (a - b > 1e-9) AS a_wins, count(*) FILTER (b - a > 1e-9) AS b_wins,
       CASE WHEN var_samp(a) >= 1e-12 AND var_samp(b) >= 1e-12 THEN corr(a, b) END AS correlation
FROM matches
GROUP BY sector_a, sector_b
