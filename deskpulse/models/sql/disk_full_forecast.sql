WITH aged AS (
    SELECT *, (us - max(us) OVER (PARTITION BY host)) / 86400e6 AS age
    FROM {{finite_readings}}
    WHERE metric = 'disk_free'
), trends AS (
    SELECT host, count(*) AS n_readings, regr_slope(value, age) AS slope, regr_intercept(value, age) AS height
    FROM aged
    GROUP BY host
    HAVING count(*) >= 5 AND max(us) - min(us) >= 3600000000
)
SELECT
    host, n_readings,
    if(abs(slope) < 1e-6, 0, slope) AS slope_per_day,
    if(abs(height) < 1e-6, 0, height) AS fitted_pct,
    CASE WHEN fitted_pct < 10.000001 THEN 0 WHEN slope_per_day < 0 THEN (10 - fitted_pct) / slope_per_day END
        AS days_left
FROM trends
