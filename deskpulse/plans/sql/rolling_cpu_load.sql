SELECT
    seq, host, ts,
    count(*) OVER w AS n_readings, avg(value) OVER w AS mean_pct, max(value) OVER w AS max_pct,
    n_readings >= 5 AND min(value) OVER w >= 80 AS sustained
FROM {{finite_readings}}
WHERE metric = 'cpu'
WINDOW w AS (PARTITION BY host ORDER BY us RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
