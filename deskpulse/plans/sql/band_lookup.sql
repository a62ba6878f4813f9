WITH looked_up AS (
    SELECT *, CASE WHEN metric = 'volume' AND state = 'muted' THEN 0 ELSE value END AS v FROM readings
)
SELECT
    seq, scale_name, host, ts, metric,
    min(band) FILTER (
        isfinite(value)
        AND (lo IS NULL OR v > lo OR lo_closed AND v = lo)
        AND (hi IS NULL OR v < hi OR hi_closed AND v = hi)
    ) AS band
FROM looked_up JOIN metric_bands USING (metric)
GROUP BY ALL
