WITH totals AS (
    SELECT spikes_only, count(ticker) AS anomaly_days, count(DISTINCT ticker) AS stocks_affected,
           sum(round(volume_ratio * 100)::HUGEINT) AS total, count(volume_ratio) AS n
    FROM (VALUES (true), (false)) AS modes (spikes_only) LEFT JOIN anomaly_modes USING (spikes_only)
    GROUP BY spikes_only
)
SELECT spikes_only, anomaly_days, stocks_affected,
       sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)) / 100 AS avg_volume_ratio
FROM totals
