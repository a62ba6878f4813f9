WITH loads AS (
    SELECT host, us, arg_max(value, seq) AS cpu FROM {{finite_readings}} WHERE metric = 'cpu' GROUP BY ALL
), pairs AS (
    SELECT t.host, model, cpu, value AS celsius
    FROM {{finite_readings}} t
    ASOF JOIN loads l ON l.host = t.host AND t.us >= l.us
    JOIN hosts h ON h.host = t.host
    WHERE metric = 'temperature' AND value > 0 AND value < 120 AND t.us - l.us <= 60000000
), fits AS (
    SELECT model, regr_intercept(celsius, cpu) AS idle_c, regr_slope(celsius, cpu) AS c_per_pct
    FROM pairs
    GROUP BY model
    HAVING count(DISTINCT cpu) > 1
)
SELECT
    host, model, idle_c, c_per_pct, count(*) AS n_pairs, avg(celsius) AS mean_c,
    idle_c + c_per_pct * avg(cpu) AS expected_c, mean_c - expected_c > 8 AS runs_hot
FROM pairs JOIN fits USING (model)
GROUP BY host, model, idle_c, c_per_pct
